"""The tries' scores against plain counting, and held-out texts against word frequencies."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import language_model, tokens
from payrisk.llm.language_model import score_texts

DOCS = "doc_id long, text string, train boolean"


def plain(docs, strength):
    """base and score of each text by dictionaries of counts."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) + [None] for i, t, _ in docs}
    one, two = Counter(), Counter()
    for i, _, train in docs:
        if train:
            one.update(split[i])
            two.update(zip([None] + split[i], split[i]))
    n = sum(one.values())
    total = n + 0.5 * (len(one) + 1)
    out = {}
    for i, w in split.items():
        p = [(one[x] + 0.5) / total for x in w]
        q = [(two[v, x] + strength * y) / (one[v] + strength) for v, x, y in zip([None] + w, w, p)]
        out[i] = (len(w), sum(one[x] > 0 for x in w), n, sum(map(math.log10, p)), sum(map(math.log10, q)))
    return out


@pytest.mark.parametrize("bucket_bytes, heavy", [(1 << 20, 1 << 20), (3000, 300), (3000, 20)])
def test_equals_plain_counting(spark, monkeypatch, bucket_bytes, heavy):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(language_model, "HEAVY", heavy)
    monkeypatch.setattr(language_model, "SLICE", 50)
    monkeypatch.setattr(tokens, "CHUNK", 2000)
    # Invented texts in which one word is a third of all, beside empty and unseen ones.
    rng = random.Random(4)
    word = lambda: "The" if rng.random() < 0.33 else f"ö{int(rng.expovariate(0.05))}"
    docs = [(0, None, True), (1, "", False), (2, "never seen", False), (3, "THE the", None)]
    docs += [(i, " ".join(word() for _ in range(rng.randint(1, 60))), i % 5 != 1) for i in range(4, 200)]
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in score_texts(spark.createDataFrame(docs, DOCS), 50.0).collect()}
    want = plain(docs, 50.0)
    assert set(got) == set(want)
    for i in want:
        assert got[i][:3] == want[i][:3]
        assert got[i][3] == pytest.approx(want[i][3], abs=1e-6)
        assert got[i][4] == pytest.approx(want[i][4], abs=2e-4 * want[i][0])


def test_one_pair_as_half_of_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(language_model, "HEAVY", 200)
    # Invented texts in which "of the" is everywhere, some of them held out.
    docs = [(i, "of the " * 12 + f"x{i % 7}", i % 5 != 1) for i in range(400)]
    df = spark.createDataFrame(docs, DOCS)
    want = plain(docs, 2000.0)
    for r in score_texts(df).collect():
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.score == pytest.approx(want[r.doc_id][4], abs=5e-3)
    _, _, words, _ = language_model._counted(df, 9)
    _, _, pairs, counts = language_model._counted(df, 9, words)
    assert len(pairs) == 3 and counts.tolist().count(12 * 320) == 1
    keyed = df.select(F.col("doc_id").alias("id"), F.hash("text").alias("version"), "train", "text")
    dealt = keyed.mapInArrow(language_model._deal(9, words, pairs), language_model.BLOCKS)
    sizes = [r.n for r in dealt.groupBy("bucket").agg(F.sum(F.length("before") / 4).alias("n")).collect()]
    assert len(sizes) == 9 and max(sizes) < 2 * sum(sizes) / 9


def test_buckets_keep_growing_in_number():
    h = tokens.mix(np.arange(400_000, dtype=np.uint64))
    bucket = tokens.bucket(h, 200_000)
    assert len(set(bucket.tolist())) > 150_000 and bucket.min() >= 0 and bucket.max() < 200_000


def test_word_order_helps_on_held_out_texts(spark):
    # Invented texts in which each word mostly follows from the one before.
    rng = random.Random(6)
    def text():
        x, out = rng.randrange(50), []
        for _ in range(80):
            out.append(f"w{x}")
            x = (x * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
        return " ".join(out)
    rows = score_texts(spark.createDataFrame([(i, text(), i % 4 > 0) for i in range(300)], DOCS), 100.0).where("not train").collect()
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", True), (1, "a b", True), (1, "c", True), (None, "a", None)], DOCS).withColumn("version", F.lit("clash"))
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in score_texts(docs).collect())
    assert got == [(0, 2, 2), (1, 2, 2), (1, 3, 3), (1, 3, 3)]
    assert [r.n_known for r in score_texts(docs.withColumn("train", F.lit(False))).collect()] == [0] * 4
    assert score_texts(docs.limit(0)).count() == 0
