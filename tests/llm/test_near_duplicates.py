"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from payrisk.llm.components import components
from payrisk.llm.near_duplicates import keep_one_of_each, near_duplicates

DOCS = "doc_id long, text string"


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def compare_all(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_equals_a_comparison_of_all_pairs(spark):
    # Invented texts: families of edited copies, some beside the limit, chains, short and empty texts.
    rng = random.Random(8)
    docs = [(0, None), (1, " "), (2, "One two"), (3, "one\nTWO"), (4, "one two three"), (5, "é"), (6, "É")]
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((9, 60, 200)))]
        for _ in range(9):
            docs.append((len(docs), " ".join(base)))
            base = list(base) if family % 2 else base
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 35))):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(999)}"
            docs.append((len(docs), " ".join(copy).upper()))
            base = copy if family % 2 else base
    rng.shuffle(docs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == compare_all(docs)


def test_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(4, text), (4, text), (9, text), (None, text), (None, "alone here"), (5, None), (6, None)], DOCS)
    docs = docs.withColumn("node", F.lit("clash"))
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect() if r.component_id)
    assert got == [(0, 4, False), (4, 4, True), (4, 4, True), (5, 5, True), (6, 6, True), (9, 4, False)]
    assert keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0 and keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 50)] + [(3, 4), (4, 3), (60, 5)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 51)}, 3: 3, 4: 3, 5: 5, 60: 5}


def test_long_texts_around_the_limit(spark):
    # Invented texts of more shingles than a sketch has samples, the later ones edited more and more.
    rng = random.Random(3)
    base = [f"w{rng.randrange(4000)}" for _ in range(2500)]
    docs = []
    for edits in (0, 20, 50, 65, 70, 75, 80, 90, 140):
        copy = list(base)
        for i in rng.sample(range(len(copy)), edits):
            copy[i] = f"n{i}"
        docs.append((len(docs), " ".join(copy)))
    docs += [(20, " ".join(base[:1880])), (21, " ".join(base[:1870])), (22, " ".join(base[700:1150]))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == compare_all(docs)
