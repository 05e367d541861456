"""Find benchmark passages in training documents by winnowing.

Of every run of ``WINDOW - GRAM + 1`` consecutive k-grams the one with the smallest
hash is a fingerprint (the leftmost on ties). Two texts that share ``WINDOW`` words
choose the same k-gram in them, so joining fingerprints finds every such passage from
about a fifth of the positions. Each match is then extended word by word in both
directions; shared runs of ``WINDOW`` words or more are hits. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.staging import read

WINDOW = 13
GRAM = 5
#: k-grams a window holds; a match needs at most this many less one words on each side.
SPAN = WINDOW - GRAM + 1
#: Longs in the bit mask that holds the benchmark's hashes.
MASK_LONGS = 4096
#: Benchmarks of up to this many characters are broadcast; larger ones are shuffled.
BROADCAST_CHARS = 20_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters, in their own case."""
    breaks = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def _known(h: str, mask: str) -> str:
    return f"getbit({mask}[int(shiftright({h}, 6) & {MASK_LONGS - 1}L)], int({h} & 63L)) = 1"


def _fingerprints(words: str, mask: str) -> Column:
    """(position, hash, context) of each chosen k-gram whose hash is in ``mask``; empty below WINDOW words.

    Hashes are of words in lower case, so that they agree wherever the words do. The
    context is the k-gram with up to SPAN - 1 words before and after it. A run of
    k-grams repeats the choice of the run before it unless its minimum differs or the
    k-gram chosen there has just been left behind.
    """
    hashed = f"transform({words}, w -> xxhash64(lower(w)))"
    grams = f"transform(sequence(0, size(a) - {GRAM}), i -> xxhash64({', '.join(f'a[i + {k}]' for k in range(GRAM))}))"
    least = f"transform(sequence(0, size(g) - {SPAN}), i -> least({', '.join(f'g[i + {k}]' for k in range(SPAN))}))"
    fresh = f"(i = 0 or m[greatest(i - 1, 0)] != x or g[greatest(i - 1, 0)] = x)"
    runs = f"filter(transform(m, (x, i) -> if({fresh} and {_known('x', mask)}, i, -1)), i -> i >= 0)"
    chosen = f"transform({runs}, i -> i + int(array_position(slice(g, i + 1, {SPAN}), m[i])) - 1)"
    marks = f"transform(array_distinct({chosen}), p -> struct(p as p, g[p] as h, {_context(words, 'p', GRAM)} as c, false as whole))"
    body = f"transform(transform(array({hashed}), a -> {grams}), g -> transform(array({least}), m -> {marks})[0])[0]"
    return F.expr(f"if(size({words}) < {WINDOW}, array(), {body})")


def _context(words: str, p: str, n: int) -> str:
    side = SPAN - 1
    return (f"struct(reverse(slice({words}, greatest({p} - {side}, 0) + 1, least({p}, {side}))) as l,"
            f" slice({words}, {p} + 1, {n}) as m, slice({words}, {p} + {n} + 1, {side}) as r)")


def _whole(words: str, lengths: str, mask: str) -> Column:
    """(position, hash, context) of every run as long as one of ``lengths`` whose hash is in ``mask``."""
    at = f"xxhash64(n, transform(slice({words}, p + 1, n), w -> lower(w)))"
    none = f"slice({words}, 1, 0)"
    runs = (f"transform(filter({lengths}, n -> n <= size({words})), n -> transform("
            f"filter(sequence(0, size({words}) - n), p -> {_known(at, mask)}),"
            f" p -> struct(p as p, {at} as h, struct({none} as l, slice({words}, p + 1, n) as m, {none} as r) as c, true as whole)))")
    return F.expr(f"flatten({runs})")


def _agree(x: Column, y: Column) -> Column:
    """How many leading words of two lists agree, A-Z being equal to a-z."""
    low = lambda w: F.translate(w, UPPER, LOWER)
    same = F.zip_with(x, y, lambda a, b: F.coalesce(low(a) == low(b), F.lit(False)))
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def _mask(marks: DataFrame) -> str:
    """SQL of a bit mask of fixed size with a bit for every hash in ``marks``.

    It spares documents the context of k-grams that no item has. A larger benchmark
    sets more bits and spares less; the matches are the same.
    """
    slot = F.shiftright("h", 6).bitwiseAND(F.lit(MASK_LONGS - 1).cast("long")).cast("int")
    bit = F.expr("shiftleft(1L, int(h & 63L))")
    longs = [0] * MASK_LONGS
    for r in marks.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).collect():
        longs[r.slot] = r.bits
    lowest = -1 << 63
    return f"array({', '.join(f'{x}L' if x != lowest else f'{x + 1}L - 1L' for x in longs)})"


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages shared with items, some of them repeatedly: doc_id, version, item_id, start, end (exclusive word positions).

    ``docs`` has doc_id, version and words, ``benchmark`` has item_id and text. An item
    of fewer than WINDOW words must occur whole; an item without words never occurs.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where("size(w) > 0")
    facts = benchmark.agg(F.sum(F.length("text")).alias("chars")).first()
    short = sorted(r[0] for r in items.where(f"size(w) < {WINDOW}").select(F.size("w")).distinct().collect())
    everything = f"array_repeat(-1L, {MASK_LONGS})"
    theirs = items.select("item_id", F.explode(F.concat(
        _fingerprints("w", everything),
        F.when(F.size("w") < WINDOW, _whole("w", "array(size(w))", everything)).otherwise(F.array()))).alias("f"))
    theirs = theirs.select("item_id", "f.h", F.col("f.c").alias("ic"))
    mask = _mask(theirs)
    found = _fingerprints("w", mask)
    if short:
        found = F.concat(found, _whole("w", f"array({', '.join(map(str, short))})", mask))
    mine = docs.select("doc_id", "version", F.col("words").alias("w")).select("doc_id", "version", F.explode(found).alias("f"))
    mine = mine.select("doc_id", "version", "f.*")
    if (facts["chars"] or 0) <= BROADCAST_CHARS:
        theirs = F.broadcast(theirs)
    hits = mine.join(theirs, "h").select(
        "doc_id", "version", "item_id", "p", "whole", F.size("c.m").alias("n"),
        _agree(F.col("c.m"), F.col("ic.m")).alias("m"),
        _agree(F.col("c.l"), F.col("ic.l")).alias("l"), _agree(F.col("c.r"), F.col("ic.r")).alias("r"))
    long_enough = (F.col("l") + F.col("n") + F.col("r") >= WINDOW) | F.col("whole")
    return hits.where((F.col("m") == F.col("n")) & long_enough).select(
        "doc_id", "version", "item_id", (F.col("p") - F.col("l")).alias("start"),
        (F.col("p") + F.col("n") + F.col("r")).alias("end"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): what it shares with the benchmark.

    Returns doc_id, version (a hash of the text), n_words, n_hit (words inside shared
    passages), item_ids (sorted strings; null ids are left out) and contaminated: at
    least a twentieth of the words are hit. Null and empty texts have no words and are
    clean. Rows that share a doc_id are judged by their own texts. An empty benchmark
    or document table gives no hits or no rows.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", version.alias("version"), words_of(F.col("text")).alias("words"))
    hits = shared_passages(docs, benchmark)
    # Overlapping passages count once: each adds what reaches beyond those before it.
    union = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, x: F.struct((a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["to"]))).alias("n"),
                              F.greatest(a["to"], x["end"]).alias("to")),
        lambda a: a["n"].cast("long"))
    per = hits.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        union.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    sizes = docs.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    out = sizes.join(per, sizes["doc_id"].eqNullSafe(per["_id"]) & (sizes["version"] == per["_version"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.select("doc_id", "version", "n_words", n_hit.alias("n_hit"),
                      F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows, all other rows and columns unchanged."""
    bad = contamination(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    version = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (version == bad["_version"]), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents leak benchmark items, and by how many words."""
    found = contamination(read(spark, data_dir, "documents", "doc_id", "text"),
                          read(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
