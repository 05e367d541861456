"""Score texts with a bigram model kept in Elias-Fano tries.

The model is p(w | v) = (c(v, w) + S p(w)) / (c(v) + S), with p(w) the smoothed word
frequency and S the ``strength`` of that prior. Its logarithm splits into a part that
needs only what was seen with w, and -log(c(v) + S), which v's own place can add. So
words are dealt to buckets by hash, each bucket builds a trie of its words and the
words before them, and every token is scored where its word lives. No model is ever
whole on one machine, and it grows with the corpus.

Words with more than HEAVY tokens are dealt by the pair (v, w) instead, and pairs with more than
HEAVY tokens by their text as well. Both are counted first, and their counts travel with the task.
"""

from __future__ import annotations

import sys
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import elias_fano, tokens
from payrisk.llm.elias_fano import EliasFano
from payrisk.llm.staging import read
from payrisk.session import ship_by_value

#: Bytes of text whose words one bucket holds.
BUCKET_BYTES = 16 << 20
#: Words and pairs of words with more tokens than this are spread over all buckets.
HEAVY = 200_000
#: Pairs that are looked up at a time.
SLICE = 100_000
#: The end of a text, which is also what stands before its first word.
END = np.uint64(0x5BD1E9955BD1E995)
#: Steps to which logarithms are rounded on their way.
STEP = 2.0 ** -24
LOW48 = np.uint64((1 << 48) - 1)

COUNTS = "bucket int, keys binary, tokens binary, learnt binary"
TOTALS = "n long, distinct long, keys array<long>, counts array<long>"
BLOCKS = "bucket int, texts binary, words binary, runs binary, before binary, number binary"
PARTS = "part int, sums binary"
SCORES = "doc_id long, train boolean, texts long, n_tokens long, n_known long, base double, score double"


def _squeeze(x: np.ndarray, kind: str = "<u4") -> bytes:
    """Compressed byte planes: the high bytes of small numbers cost nothing."""
    x = np.ascontiguousarray(x.astype(kind))
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()
    return len(x).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _expand(blob: bytes, kind: str = "<u4") -> np.ndarray:
    n, size = int.from_bytes(blob[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob[4:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _bound(*blobs: bytes) -> bytes:
    """Several blobs as one, each after its length."""
    return b"".join(len(b).to_bytes(4, "little") + b for b in blobs)


def _unbound(blob: bytes) -> list[bytes]:
    out, at = [], 0
    while at < len(blob):
        n = int.from_bytes(blob[at:at + 4], "little")
        out.append(blob[at + 4:at + 4 + n])
        at += 4 + n
    return out


def _split(sorted_keys: np.ndarray):
    cuts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.empty(0, int)
    return zip(cuts, np.append(cuts[1:], len(sorted_keys)))


def _stream(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token, ends included, with a 32-bit code of the one before it and the text it stands in."""
    w, texts = tokens.Words(data, bounds, lower=True), len(bounds) - 1
    stream, text = np.full(len(w.hashes) + texts, END), np.empty(len(w.hashes) + texts, np.int64)
    at = np.arange(len(w.hashes)) + w.text
    stream[at], text[at] = w.hashes, w.text
    text[w.first[1:] + np.arange(texts)] = np.arange(texts)
    return stream, (tokens.mix(np.concatenate([[END], stream[:-1]])) >> np.uint64(32)).astype(np.uint32), text


def _pair(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash of a word's low bits and the code of the word before it."""
    return tokens.mix((words & LOW48) ^ tokens.mix(before.astype(np.uint64) + np.uint64(1)))


def _among(x: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which of ``x`` are in the sorted array ``few``."""
    return few[np.minimum(np.searchsorted(few, x), len(few) - 1)] == x if len(few) else np.zeros(len(x), bool)


def _count(buckets: int, heavy: np.ndarray | None = None):
    """How often each word stands in all texts and in training texts; with ``heavy``, each pair that ends in one of these.

    Counts are added up in the task before they leave it.
    """
    def send(keys, counts):
        bucket = tokens.bucket(keys, buckets)
        rows = [(int(bucket[a]), keys[a:b].tobytes(), _squeeze(counts[0, a:b]), _squeeze(counts[1, a:b])) for a, b in _split(bucket)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                                          ["bucket", "keys", "tokens", "learnt"])

    def run(batches):
        keys, counts = np.empty(0, np.uint64), np.empty((2, 0), np.int64)
        for batch in batches:
            for part, data, bounds in tokens.chunks(batch):
                new, before, text = _stream(data, bounds)
                learn = part.column("train").to_numpy(zero_copy_only=False)[text]
                if heavy is not None:
                    often = _among(new, heavy)
                    new, learn = _pair(new[often], before[often]), learn[often]
                found, place = np.unique(new, return_inverse=True)
                own = np.stack([np.bincount(place, minlength=len(found)), np.bincount(place, learn, len(found)).astype(np.int64)])
                keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
                counts = np.stack([np.bincount(place, np.concatenate(x), len(keys)).astype(np.int64) for x in zip(counts, own)])
                if len(keys) > 1_000_000:
                    yield send(keys, counts)
                    keys, counts = keys[:0], counts[:, :0]
        if len(keys):
            yield send(keys, counts)

    return run


def _total(key, table):
    """Training tokens and distinct training words of a bucket, and the training counts of its heavy words."""
    keys = np.concatenate([np.frombuffer(b, np.uint64) for b in table.column("keys").to_pylist()])
    keys, place = np.unique(keys, return_inverse=True)
    every, learnt = (np.bincount(place, np.concatenate([_expand(b) for b in table.column(c).to_pylist()])).astype(np.int64) for c in ("tokens", "learnt"))
    top = np.flatnonzero(every > HEAVY)
    return pa.table({"n": pa.array([int(learnt.sum())]), "distinct": pa.array([int((learnt > 0).sum())]),
                     "keys": pa.array([keys[top].view(np.int64).tolist()], pa.list_(pa.int64())), "counts": pa.array([learnt[top].tolist()], pa.list_(pa.int64()))})


def _counted(docs: DataFrame, buckets: int, heavy: np.ndarray | None = None) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Training tokens, distinct ones, and the heavy ones among all, sorted, with their training counts."""
    rows = docs.select("text", "train").mapInArrow(_count(buckets, heavy), COUNTS).groupBy("bucket").applyInArrow(_total, TOTALS).collect()
    keys = np.array([k for r in rows for k in r["keys"]], np.int64).view(np.uint64)
    counts = np.array([c for r in rows for c in r["counts"]], np.int64)
    order = np.argsort(keys)
    return sum(r.n for r in rows), sum(r.distinct for r in rows), keys[order], counts[order]


def _deal(buckets: int, heavy: np.ndarray, heavy_pairs: np.ndarray):
    """Every token with the word before it, by bucket and word."""
    kinds = [pa.int32()] + [pa.binary()] * 5

    def run(batches):
        for batch in batches:
            for part, data, bounds in tokens.chunks(batch):
                stream, before, text = _stream(data, bounds)
                ids, versions, train = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version", "train"))
                bucket = tokens.bucket(stream, buckets)
                often = np.flatnonzero(_among(stream, heavy))
                pair = _pair(stream[often], before[often])
                bucket[often] = tokens.bucket(pair, buckets)
                most = _among(pair, heavy_pairs)
                own = tokens.mix(ids.view(np.uint64) ^ versions.astype(np.uint64))[text[often[most]]]
                bucket[often[most]] = tokens.bucket(tokens.mix(pair[most] ^ own), buckets)
                order = np.lexsort((stream, bucket))
                rows = []
                for a, b in _split(bucket[order]):
                    x = order[a:b]
                    words, runs = np.unique(stream[x], return_counts=True)
                    used, number = np.unique(text[x], return_inverse=True)
                    texts = _squeeze(ids[used], "<i8"), versions[used].astype("<i4").tobytes(), np.packbits(train[used]).tobytes()
                    rows.append((int(bucket[x[0]]), _bound(*texts),
                                 words.view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), _squeeze(runs), before[x].astype("<u4").tobytes(), _squeeze(number)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["bucket", "texts", "words", "runs", "before", "number"])
    return run


class Quantised:
    """Numbers in 16 bits, evenly between the least and the greatest."""

    def __init__(self, x: np.ndarray):
        self.least = float(x.min()) if len(x) else 0.0
        self.step = (float(x.max()) - self.least) / 65535 if len(x) else 0.0
        self.codes = np.round((x - self.least) / (self.step or 1.0)).astype(np.uint16)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.codes[i]


class Trie:
    """Words, and under each the words seen before it, as memory-mapped levels.

    The second level holds, for each word, its predecessors' 32-bit codes on top of the
    last value of the word before, which makes the level one rising sequence; a look-up
    adds the same base and searches its successor between two pointers.
    """

    def __init__(self, words, before, seen, prior_words, prior_counts, total: float, strength: float, file):
        """``words`` and ``before`` are distinct sorted pairs, ``seen`` their training counts, all above 0."""
        self.strength, self.unseen = strength, 0.5 / total
        level = np.union1d(words, prior_words)
        parent = np.searchsorted(level, words)
        counts = np.bincount(parent, seen, len(level))
        counts[np.searchsorted(level, prior_words)] = prior_counts
        first = np.searchsorted(parent, np.arange(len(level) + 1))
        last = np.where(np.diff(first) > 0, before[np.maximum(first[1:], 1) - 1] if len(seen) else 0, 0).astype(np.uint64)
        base = np.concatenate([[np.uint64(0)], np.cumsum(last)])
        prior = (counts + 0.5) / total
        self.words, self.pointers, self.before = EliasFano.of(level), EliasFano.of(first), EliasFano.of(base[parent] + before)
        self.counts = counts.astype(np.int64)
        self.alone = Quantised(np.log10(strength * prior))
        self.context = Quantised(np.log10(counts + strength))
        self.pair = Quantised(np.log10(seen + strength * prior[parent]))
        for ef in (self.words, self.pointers, self.before):
            ef.__init__(ef.size, ef.low_bits, [_mapped(a, file) for a in ef.arrays])
        self.counts = _mapped(self.counts, file)
        for q in (self.alone, self.context, self.pair):
            q.codes = _mapped(q.codes, file)

    def look_up(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's training count and its share of the text's log10 probability."""
        score = np.full(len(words), np.log10(self.strength * self.unseen) - np.log10(self.strength))
        counts = np.zeros(len(words), np.int64)
        if not self.words.size:
            return counts, score
        i = self.words.successor(words, np.zeros(len(words), np.int64), np.full(len(words), self.words.size))
        known = np.flatnonzero((i < self.words.size) & (self.words[np.minimum(i, self.words.size - 1)] == words))
        i, before = i[known], before[known].astype(np.uint64)
        counts[known] = self.counts[i]
        part = self.alone[i]
        start, stop = self.pointers[i].astype(np.int64), self.pointers[i + 1].astype(np.int64)
        if self.before.size:
            base = np.where(start > 0, self.before[np.maximum(start - 1, 0)], np.uint64(0))
            j = self.before.successor(base + before, start, stop)
            met = np.flatnonzero((j < stop) & (self.before[np.minimum(j, self.before.size - 1)] == base + before))
            part[met] = self.pair[j[met]]
        score[known] = part - self.context[i]
        return counts, score


def _mapped(x: np.ndarray, file) -> np.ndarray:
    """``x`` written to the end of ``file`` and mapped from there."""
    if not x.size:
        return x
    at = file.seek(0, 2)
    file.write(np.ascontiguousarray(x).tobytes() + bytes(-x.nbytes % 8))
    file.flush()
    return np.memmap(file, x.dtype, "r", at, x.shape)


def _score(parts: int, total: float, strength: float, heavy: np.ndarray, heavy_counts: np.ndarray, heavy_pairs: np.ndarray, pair_counts: np.ndarray):
    """Build one bucket's trie from its training texts, score all its tokens, and pack each text's sums by part."""
    low = heavy & LOW48
    order = np.argsort(low)

    def run(key, table):
        words, runs, before, text, ids, versions, train, offset = [], [], [], [], [], [], [], 0
        for r in table.to_pylist():
            header = _unbound(r["texts"])
            own = _expand(header[0], "<i8")
            w = np.zeros((len(r["words"]) // 6, 8), np.uint8)
            w[:, :6] = np.frombuffer(r["words"], np.uint8).reshape(-1, 6)
            words.append(w.view("<u8").ravel())
            runs.append(_expand(r["runs"]))
            before.append(np.frombuffer(r["before"], "<u4"))
            text.append(_expand(r["number"]) + np.uint32(offset))
            ids.append(own)
            versions.append(np.frombuffer(header[1], "<i4"))
            train.append(np.unpackbits(np.frombuffer(header[2], np.uint8), count=len(own)).astype(bool))
            offset += len(own)
        words, runs, before, text, ids, versions, train = map(np.concatenate, (words, runs, before, text, ids, versions, train))
        ends = np.bincount(text[np.repeat(words == END & LOW48, runs)], minlength=offset)
        # Equal pairs are looked up once: a pair is the number of its word, then the code before it.
        words, number = np.unique(words, return_inverse=True)
        pairs = np.repeat(number.astype(np.uint64) << np.uint64(32), runs) | before
        del before, runs, number
        by_pair = np.argsort(pairs)
        pairs, text = pairs[by_pair], text[by_pair]
        del by_pair
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(np.append(first, len(pairs)))
        pairs = pairs[first]
        word, code = words[(pairs >> np.uint64(32)).astype(np.int64)], pairs & np.uint64(0xFFFFFFFF)
        seen = np.add.reduceat(train[text], first, dtype=np.int64)
        spread = _pair(word, code)
        most = _among(spread, heavy_pairs)
        seen[most] = pair_counts[np.searchsorted(heavy_pairs, spread[most])]
        met = seen > 0
        counts, score = np.empty(len(pairs), np.int64), np.empty(len(pairs))
        with tempfile.TemporaryFile() as file:
            trie = Trie(word[met], code[met], seen[met], low[order], heavy_counts[order], total, strength, file)
            for a in range(0, len(pairs), SLICE):
                counts[a:a + SLICE], score[a:a + SLICE] = trie.look_up(word[a:a + SLICE], code[a:a + SLICE])
            del trie
        summed = lambda x: np.bincount(text, np.repeat(x, times), offset)
        columns = np.stack([train, ends, np.bincount(text, minlength=offset), summed(counts > 0),
                            np.rint(summed(np.log10((counts + 0.5) / total)) / STEP), np.rint(summed(score) / STEP)]).astype(np.int64)
        part = (tokens.mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        by_part = np.lexsort((versions, ids, part))
        rows = []
        for a, b in _split(part[by_part]):
            x = by_part[a:b]
            rows.append((int(part[x[0]]), _bound(_squeeze(np.diff(ids[x], prepend=0), "<i8"), versions[x].astype("<i4").tobytes(),
                                                 *[_squeeze(c[x], "<i8") for c in columns])))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["part", "sums"])

    return run


def _gather(key, table):
    """Add up what the buckets found for each text."""
    blobs = [_unbound(b) for b in table.column("sums").to_pylist()]
    ids = np.concatenate([np.cumsum(_expand(b[0], "<i8")) for b in blobs])
    versions = np.concatenate([np.frombuffer(b[1], "<i4") for b in blobs])
    train, *sums = (np.concatenate([_expand(b[k], "<i8") for b in blobs]) for k in range(2, 8))
    order = np.lexsort((train, versions, ids))
    keys = np.stack([ids, versions, train])[:, order]
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    texts, n_tokens, n_known, base, score = (np.add.reduceat(x[order], first) for x in sums)
    return pa.table({"doc_id": keys[0, first], "train": keys[2, first] > 0, "texts": texts, "n_tokens": n_tokens, "n_known": n_known,
                     "base": base * STEP, "score": score * STEP})


def score_texts(docs: DataFrame, strength: float = 2000.0) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, train) with a model of those where ``train``.

    Returns doc_id, train, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score (by word frequency alone) and score, both log10 of the whole
    text's probability. A-Z equal a-z. Null texts are empty: an end only. A null ``train``
    is false, a null doc_id stays null. Without training texts every word is unseen.
    """
    for module in (tokens, elias_fano, sys.modules[__name__]):
        ship_by_value(module)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), F.hash("text").alias("version"),
                       F.coalesce("train", F.lit(False)).alias("train"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(-(-size // BUCKET_BYTES) or 1)
    n, distinct, heavy, counts = _counted(docs, buckets)
    _, _, pairs, pair_counts = _counted(docs, buckets, heavy)
    sums = docs.mapInArrow(_deal(buckets, heavy, pairs), BLOCKS).groupBy("bucket").applyInArrow(
        _score(buckets, n + 0.5 * (distinct + 1), strength, heavy, counts, pairs, pair_counts), PARTS)
    whole = sums.groupBy("part").applyInArrow(_gather, SCORES)
    # Repeated rows were summed together; each gets its share.
    each = F.explode(F.array_repeat(F.lit(1), F.col("texts").cast("int")))
    return whole.select(
        F.when(F.col("doc_id") != -1 << 63, F.col("doc_id")).alias("doc_id"), "train",
        *[(F.col(c) / F.col("texts")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base") / F.col("texts")).alias("base_score"),
        (F.col("score") / F.col("texts")).alias("score"), each.alias("_")).drop("_")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read(spark, data_dir, "documents", "doc_id", "text").withColumn("train", ~held_out)
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
