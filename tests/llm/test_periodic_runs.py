"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import tokens
from payrisk.llm.periodic_runs import collapse_runs, runs_of


def search(words):
    """Every (start, length, smallest period) by comparing all words q apart, for every q."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(12, 2 * q))


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def made_up():
    """Words over few letters, where runs of all periods meet, nest and touch."""
    rng = random.Random(8)
    texts = ["", "a", "a" * 200, fibonacci(400), "".join("ab"[bin(i).count("1") % 2] for i in range(300))]
    for d in range(2, 6):
        for m in range(8, 40, 5):
            root = "abcdef"[:d] if rng.random() < 0.5 else "a" * (d - 1) + "b"
            one = (root * 60)[rng.randrange(d):][:m * 2 + rng.randrange(d)]
            texts.append(one + (root * 60)[rng.randrange(d):][:m * 3] + rng.choice("abx") * rng.randrange(3) + one)
    for _ in range(150):
        text = ""
        while len(text) < rng.choice((20, 100, 400)):
            root = "".join(rng.choice("ab" if rng.random() < 0.7 else "abcde") for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 40, 70))))
            for _ in range(rng.randrange(3)):
                root += root[:rng.randrange(len(root)) + 1]
            text += (root * 9)[:int(len(root) * rng.uniform(0.5, 5))]
        texts.append(text)
    return texts


def test_equals_a_search_over_all_periods():
    texts = made_up()
    hashes = tokens.mix(np.array([ord(c) for t in texts for c in t], np.uint64))
    text, runs = runs_of(hashes, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    for i, t in enumerate(texts):
        assert list(map(tuple, runs[text == i].tolist())) == search(t), t


@pytest.mark.parametrize("chunk", [400, 4 << 20])
def test_texts_keep_one_period_of_each_run(spark, monkeypatch, chunk):
    monkeypatch.setattr(tokens, "CHUNK", chunk)
    docs = [(i, " ".join(t)) for i, t in enumerate(made_up())] + [(900, None), (901, " \n "), (901, " \n "), (None, "né " * 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("runs", F.lit("clash")).withColumn("a.b", F.lit(1))
    got = collapse_runs(df)
    assert got.columns == ["doc_id", "text", "a.b", "runs"]
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text.split(), [tuple(x) for x in r.runs]) for r in got.collect()), key=lambda r: r[0])
    want = []
    for i, t in docs:
        words = (t or "").split()
        runs = search(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i if i is not None else -1, [w for k, w in enumerate(words) if k not in gone], runs))
    assert rows == sorted(want, key=lambda r: r[0])
    assert collapse_runs(df.limit(0)).count() == 0


def test_white_space_outside_runs_stays(spark):
    text = "Before.\n\n" + "go  round\n" * 9 + "After  it.\n"
    assert collapse_runs(spark.createDataFrame([(text,)], "text string")).first().text == "Before.\n\ngo  round\nAfter  it.\n"
