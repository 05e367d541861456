"""The corpus pipeline on a few documents: what must go goes, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from payrisk.llm.staging import stage

DOCS = "doc_id long, source string, lang string, text string, n_chars long, words string"


def invented(seed, n=120):
    """A made-up text of words that no other seed gives."""
    rng = random.Random(seed)
    return " ".join(f"w{seed}x{rng.randrange(10**6)}" for _ in range(n))


def tables(spark, folder, rows):
    docs = [(i, s, "en", t, None if t is None else len(t), "clash") for i, s, t in rows]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    item = invented(3, 40)
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def kept_by_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, folder), "test")
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    return kept, docs


def test_each_stage_takes_effect(spark, tmp_path):
    shared = invented(9, 60)
    rows = [(1, "a", invented(1)), (2, "a", invented(1) + " more"), (3, "b", invented(30) + " " + invented(3, 40)),
            (4, "b", invented(4) + " " + shared), (5, None, invented(5) + " " + shared), (6, "b", "too short"), (7, "b", None), (8, "a", "")]
    tables(spark, tmp_path, rows)
    kept, _ = kept_by_stage(spark, str(tmp_path))
    assert kept["quality rules"] == [1, 2, 3, 4, 5]
    assert kept["near duplicates"] == kept["repeated passages"] == [1, 3, 4, 5]
    assert kept["benchmark decontamination"] == [1, 4, 5]
    assert set(kept["source mix"]) <= {1, 4, 5}


def test_an_empty_table_gives_an_empty_mix(spark, tmp_path):
    tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
