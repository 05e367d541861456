"""Document statistics against a plain recount, and the guarantee of certified cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from payrisk.llm.quality import certified_cutoffs, judge, measure

DOCS = "doc_id long, lang string, text string"
LABELS = "doc_id long, quality int"


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measure_equals_a_plain_recount(spark):
    # Invented texts: nulls, white space only, no-break spaces, repeats, overlaps, astral characters.
    texts = [None, "", " \n\t", "a b", "a b c", "a b c a b c", "x x x x x", "a b c\r\nd \x0be", "l\nl\n\nl ",
             "été \U0001f600 # * | <b>", "a b c d a b c e b c d", "p q\n\np q\np q r s", " lead and trail ",
             " ".join(f"w{i % 70}" for i in range(500))]
    df = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(df).collect()}
    assert got == {i: recount(t) for i, t in enumerate(texts)}


def labelled(spark, good, bad):
    """Rows with a share of symbols per word, all other badness zero."""
    rows = [("en", True, s) for s in good] + [("en", False, s) for s in bad]
    return spark.createDataFrame(rows, "lang string, good boolean, n_symbols long").select(
        "*", *[F.lit(v).cast("long").alias(k) for k, v in
               {"n_words": 100, "word_chars": 500, "n_marks": 0, "n_repeat_words": 0}.items()])


def binomial_cdf(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


def test_cutoff_is_certified_and_separates(spark):
    good = [0] * 2990 + [60] * 10
    cut = certified_cutoffs(labelled(spark, good, [50] * 40 + [90] * 60), "lang", "good", 0.04, 0.05).collect()
    assert [(r.rule, r.cutoff) for r in cut] == [("symbols", 0.5)]
    assert binomial_cdf(cut[0].good_rejected, 3000, 0.04 / 3) <= 0.05 / 3
    # With ten more good documents at the same badness the bound no longer holds there.
    worse = certified_cutoffs(labelled(spark, good[:-40] + [60] * 50, [50] * 40 + [90] * 60), "lang", "good", 0.04, 0.05).collect()
    assert [r.cutoff for r in worse] == [0.9]
    assert binomial_cdf(50, 3000, 0.04 / 3) > 0.05 / 3


def test_few_labels_certify_nothing(spark):
    assert certified_cutoffs(labelled(spark, [0] * 50, [90] * 50), "lang", "good").count() == 0


def test_judge_handles_odd_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "en", text), (1, "en", text), (2, None, None), (None, "de", text), (3, "en", "short")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], LABELS)
    got = sorted((r.doc_id or 0, r.base_failed, r.kept) for r in judge(docs, labels).collect())
    assert got == [(0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, True, False)]
    assert judge(docs.limit(0), labels.limit(0)).count() == 0
