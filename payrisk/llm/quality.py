"""Quality rules whose cutoffs are certified on labelled documents.

A rule maps a document to a badness in [0, 1]; documents at or above the rule's
cutoff are rejected. The cutoff is not a guess: on the labelled holdout, the good
documents it would reject are counted, and an exact binomial (Clopper-Pearson)
test must show that the true false-rejection rate is at most the rule's share of
``max_false_rejection``. Cutoffs of one rule are tested from lenient to strict,
which needs no correction since the counts only grow; across rules and strata the
error probability ``delta`` is divided (Bonferroni). So with probability
``1 - delta`` the rules together reject at most ``max_false_rejection`` of the
good documents of every stratum at once. A stratum with too few labels to prove
anything gets no cutoffs.

Everything is DataFrame expressions; one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.staging import read, stage

WORD_BREAK = r"[ \t-\r]+"
#: Cutoffs are multiples of 1 / GRID.
GRID = 200


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the text's counts and shares added.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_marks
    (exclamation and question marks). Words are runs of anything but ASCII white
    space; ``n_repeat_words`` counts words inside 3-word windows that occur twice or
    more in the text. A null or empty text has zeros.
    """
    keep = [c for c in docs.columns if c != text]
    t = F.coalesce(F.col("_t"), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    df = docs.select(*keep, F.col(text).alias("_t")).select(
        *keep,
        _count_of(t, r"[#*$%&|<>]").alias("n_symbols"),
        _count_of(t, r"[!?]").alias("n_marks"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.array_remove(F.split(t, WORD_BREAK), "").alias("_w"),
    )
    df = df.select(
        *keep, "n_symbols", "n_marks", "n_dup_lines",
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        _window_hashes("_w").alias("_g"),
    )
    return df.withColumn("n_repeat_words", _repeated_words("_g").cast("long")).drop("_g")


def _count_of(text: Column, one: str) -> Column:
    """How many characters match the class ``one``."""
    return (F.length(text) - F.length(F.regexp_replace(text, one + "+", ""))).cast("long")


def _window_hashes(words: str) -> Column:
    """A 64-bit hash of each 3-word window, in text order."""
    return F.expr(
        f"if(size({words}) < 3, array(),"
        f" transform(sequence(0, size({words}) - 3),"
        f" i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2])))"
    )


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it by ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words(hashes: str) -> Column:
    """Words covered by windows whose hash occurs twice or more.

    Most texts have few repeated hashes or none. A 64-bit mask of these hashes'
    last six bits leaves few windows to sort by (hash, position); sorting puts equal
    windows side by side, and each repeated position then adds the part of its
    three words that the one before it leaves.
    """
    again = "filter(o, (x, i) -> i > 0 and x = o[greatest(i - 1, 0)])"
    mask = _let(f"sort_array({hashes})", "o",
                f"aggregate({again}, 0L, (m, x) -> m | shiftleft(1L, int(x & 63L)))")
    near = f"filter(transform({hashes}, (h, i) -> struct(h as h, i as i)), x -> (shiftright(m, int(x.h & 63L)) & 1L) = 1L)"
    repeated = ("filter(s, (x, j) -> (j > 0 and s[greatest(j - 1, 0)].h = x.h)"
                " or (j < size(s) - 1 and s[least(j + 1, size(s) - 1)].h = x.h))")
    count = (f"aggregate(array_sort(transform({repeated}, x -> x.i)), struct(0L as n, -3 as last),"
             " (a, x) -> struct(a.n + least(3, x - a.last) as n, x as last), a -> a.n)")
    found = _let(mask, "m", _let(f"array_sort({near})", "s", count))
    return F.expr(f"if(size(array_distinct({hashes})) = size({hashes}), 0L, {found})")


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def rules() -> dict[str, Column]:
    """Badness in [0, 1] by rule name, from the columns of :func:`measure`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = {
        "symbols": F.col("n_symbols") / words,
        "marks": F.col("n_marks") / words,
        "repeats": F.col("n_repeat_words") / words,
    }
    return {k: F.least(v, F.lit(1.0)) for k, v in share.items()}


def _allowed_rejections(n: Column, rate: Column, delta: Column) -> Column:
    """The most rejections k with P(Binomial(n, rate) <= k) <= delta, or -1."""
    n, rate, delta = n.cast("double"), rate.cast("double"), delta.cast("double")
    steps = F.sequence(F.lit(0), F.ceil(n * rate).cast("int"))
    start = F.struct(
        (n * F.log(1 - rate)).alias("logp"), F.lit(0.0).alias("cdf"), F.lit(-1).alias("k"))

    def add(a: Column, i: Column) -> Column:
        cdf = a["cdf"] + F.exp(a["logp"])
        logp = a["logp"] + F.log((n - i) / (i + 1)) + F.log(rate / (1 - rate))
        return F.struct(F.coalesce(logp, F.lit(float("-inf"))).alias("logp"), cdf.alias("cdf"),
                        F.when(cdf <= delta, i).otherwise(a["k"]).alias("k"))

    return F.aggregate(steps, start, add, lambda a: a["k"])


def certified_cutoffs(
    labelled: DataFrame,
    stratum: str,
    good: str,
    max_false_rejection: float = 0.02,
    delta: float = 0.05,
    min_surplus: float = 0.02,
) -> DataFrame:
    """One row per stratum and rule that may reject: stratum, rule, cutoff and its evidence.

    ``labelled`` has the columns of :func:`measure`, the stratum and a boolean
    ``good``; rows with a null label are ignored. Among the certified cutoffs the
    one with the largest surplus of bad over good shares rejected is taken, the
    more lenient on ties; a rule whose surplus stays below ``min_surplus`` gets no row. The table is at most
    (strata x rules) long.
    """
    names = rules()
    share = max_false_rejection / len(names)
    scored = labelled.where(F.col(good).isNotNull()).select(
        F.col(stratum).alias("stratum"), F.col(good).alias("good"),
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("rule"), F.floor(v * GRID).cast("int").alias("bin"))
            for k, v in names.items()
        ])).alias("r"),
    )
    # Histograms of at most GRID + 1 rows per stratum and rule carry all that follows.
    bins = scored.groupBy("stratum", "r.rule", "r.bin").agg(
        F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b"))
    curve = bins.groupBy("stratum", "rule").agg(
        F.sum("g").alias("n_good"), F.sum("b").alias("n_bad"),
        F.collect_list(F.struct("bin", "g", "b")).alias("bins"))
    tests = max(1, labelled.select(stratum).distinct().count() * len(names))
    curve = curve.withColumn(
        "allowed", _allowed_rejections(F.col("n_good"), F.lit(share), F.lit(delta / tests)))
    zero = F.lit(0).cast("long")
    at = lambda c: F.aggregate(
        F.filter("bins", lambda x: x["bin"] >= c["bin"]), F.struct(zero.alias("g"), zero.alias("b")),
        lambda a, x: F.struct((a["g"] + x["g"]).alias("g"), (a["b"] + x["b"]).alias("b")))
    options = curve.select(
        "stratum", "rule", "n_good", "n_bad", "allowed",
        F.explode(F.transform(F.filter("bins", lambda x: x["bin"] > 0),
                              lambda x: F.struct(x["bin"].alias("bin"), at(x).alias("hit")))).alias("o"))
    surplus = F.col("o.hit.b") / F.col("n_bad") - F.col("o.hit.g") / F.col("n_good")
    options = options.where("o.hit.g <= allowed and n_bad > 0 and n_good > 0").withColumn("surplus", surplus).where(F.col("surplus") >= min_surplus)
    best = options.groupBy("stratum", "rule").agg(F.max(F.struct(
        "surplus", "o.bin", F.col("o.hit.g").alias("good_rejected"),
        F.col("o.hit.b").alias("bad_rejected"), "n_good", "n_bad")).alias("m"))
    return best.select("stratum", "rule", (F.col("m.bin") / F.lit(float(GRID))).alias("cutoff"),
                       "m.good_rejected", "m.n_good", "m.bad_rejected", "m.n_bad")


def judge(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.02,
    delta: float = 0.05,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, stratum): counts, base_failed, failed_rules, kept.

    ``labels`` (doc_id, quality 0 or 1) is the holdout; it is matched by doc_id, and
    an id with contradicting labels counts as unlabelled. Documents that fail the
    base rules are rejected outright and take no part in choosing cutoffs, as the
    cutoffs act on the rest only. Null and empty texts have no words and fail.
    Repeated documents are judged alike. Empty tables give empty results.
    """
    m = stage(measure(docs.select("doc_id", F.col(stratum).alias("_stratum"), "text")), "quality")
    m = m.withColumn("base_failed", base_failed())
    truth = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("lo"), F.max("quality").alias("hi")).where("lo = hi")
             .select("doc_id", (F.col("lo") > 0).alias("_good")))
    cut = certified_cutoffs(m.where("not base_failed").join(truth, "doc_id"), "_stratum", "_good",
                            max_false_rejection, delta)
    limits = cut.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cut"))
    joined = m.join(limits, m["_stratum"].eqNullSafe(limits["stratum"]), "left")
    failed = F.filter(
        F.array(*[F.when(v >= F.try_element_at("_cut", F.lit(k)), F.lit(k)) for k, v in rules().items()]),
        lambda x: x.isNotNull())
    return joined.withColumn("failed_rules", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects; columns unchanged.

    Rows are matched by doc_id; a null id stands for itself and goes if any such row fails.
    """
    bad = judge(docs, labels, stratum).where("not kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit to train on, by rules that rejected few good documents in the labels."""
    return judge(read(spark, data_dir, "documents", "doc_id", "lang", "text"),
                 read(spark, data_dir, "labels", "doc_id", "quality"))
