"""Passage removal against a search over all windows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from payrisk.llm import repeats, tokens

DOCS = "doc_id long, text string"


def search(docs, n=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < i for j in range(n)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


def test_equals_a_search_over_all_windows(spark, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK", 3000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    # Invented texts that share passages, whole copies, runs of one word and no-break spaces.
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 60)] + ["x " * 40]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "a b été \U0001f600 " * 9)]
    for i in range(4, 120):
        docs.append((i, "\n".join(x for _ in range(rng.randint(1, 4)) for x in (text(rng.randint(0, 30)), rng.choice(shared)))))
    docs += [(200 + i, docs[i][1]) for i in range(3, 30)]
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, DOCS).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in repeats.remove_repeats(df).collect()}
    want = {i: (a, b, " ".join(c).split()) for i, (a, b, c) in search(docs).items()}
    assert got == want


def test_text_outside_the_interval_is_unchanged(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, f"Before.\n\n{passage}\n\nAfter  it."), (2, None), (None, passage), (None, passage)], DOCS)
    docs = docs.withColumn("id", F.lit("clash")).withColumn("n_words", F.lit("clash"))
    got = repeats.remove_repeats(docs)
    assert got.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    assert sorted((r.doc_id or 9, r.text) for r in got.collect()) == [(1, passage), (2, ""), (2, "Before.\n\nAfter  it."), (9, ""), (9, "")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_hashes_that_differ_stay_apart_inside_a_bucket():
    # With 256 buckets, equal top bytes share a bucket; all other bits must survive packing.
    hashes = np.uint64(7 << 56) + (np.uint64(1) << np.arange(56, dtype=np.uint64))
    sent, order, at = repeats._unpack(repeats._pack(hashes, np.arange(56), np.arange(56)), 56)
    assert len(set(sent.tolist())) == 56 and order.tolist() == at.tolist() == list(range(56))
