"""Winnowing against a search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from payrisk.llm.decontaminate import contamination, drop_contaminated

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def search(text, items):
    """(n_words, n_hit, sorted item ids) by comparing every window."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_equals_a_search_for_every_window(spark):
    # Invented texts over few words, so that grams repeat, windows overlap and hashes tie.
    rng = random.Random(5)
    text = lambda n, v: " ".join(rng.choice(v) for _ in range(n))
    few, many = ["a", "B", "ä", "É"], [f"w{i}" for i in range(40)]
    items = [(i, text(rng.randint(13, 40), many)) for i in range(8)]
    items += [(8, "One"), (9, "two-three"), (10, text(12, many)), (11, text(30, ["a", "b"])), (12, None), (13, "..."), (14, text(20, few))]
    docs = [(0, None), (1, ""), (2, "ONE, and two three"), (3, "a " * 60), (4, text(300, few)), (5, text(300, ["A", "b"])), (6, "é one")]
    for i in range(7, 40):
        parts = [text(rng.randint(0, 30), many)]
        for _ in range(rng.randint(0, 3)):
            w = words(rng.choice(items)[1])
            a = rng.randint(0, len(w))
            parts += [", ".join(w[a:a + rng.randint(10, 25)]).upper(), text(rng.randint(0, 9), many)]
        docs.append((i, "\n".join(parts)))
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == {i: search(t, items) for i, t in docs}
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)


def test_odd_tables(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "clean text"), (None, passage), (2, None)], DOCS).withColumn("words", F.lit("clash"))
    items = spark.createDataFrame([(None, passage), (7, passage), (7, passage)], ITEMS)
    got = sorted((r.doc_id or 0, r.n_hit, tuple(r.item_ids)) for r in contamination(docs, items).collect())
    assert got == [(0, 15, ("7",)), (1, 0, ()), (1, 15, ("7",)), (1, 15, ("7",)), (2, 0, ())]
    assert sorted(r.text or "" for r in drop_contaminated(docs, items).collect()) == ["", "clean text"]
    assert drop_contaminated(docs, items).columns == docs.columns
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), items).count() == 0
