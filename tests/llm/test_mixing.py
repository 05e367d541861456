"""Source targets by hand, and the rounding's totals, limits and repeatability."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payrisk.llm import mixing
from payrisk.llm.mixing import copies, mix, source_targets

DOCS = "doc_id long, source string, text string"


def test_targets_share_the_excess_by_weight(spark):
    # 1000 words; weights 1, 2, 3, 1: "b" stops at 3 * 50 and its excess goes to the others.
    sized = spark.createDataFrame([("a", 500), ("b", 50), ("c", 300), (None, 150)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    assert got == {"b": 150.0, "a": pytest.approx(170.0), "c": pytest.approx(510.0), None: pytest.approx(170.0)}


def corpus(spark, n=3000):
    text = F.array_join(F.array_repeat(F.lit("w"), (F.col("doc_id") * 37 % 90 + 1).cast("int")), " ")
    return spark.range(n).select(F.col("id").alias("doc_id")).select(
        "doc_id", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 7 == 0, None).otherwise("b").alias("source"), text.alias("text"))


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    plan = copies(docs).collect()
    assert len(plan) == 3000 and all(0 <= r.copies <= 3 for r in plan)
    for source in ("hot", "b", None):
        rows = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 90
    again = copies(docs.repartition(5, "text")).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in plan)


def test_long_and_short_documents_are_taken_alike(spark):
    plan = [r for r in copies(corpus(spark)).collect() if r.source == "b"]
    for part in ([r for r in plan if r.size <= 45], [r for r in plan if r.size > 45]):
        mean = sum(r.copies for r in part) / len(part)
        assert abs(mean - part[0].target / part[0].source_size) < 0.08


def test_documents_that_are_carried_on_keep_their_chance(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    # 2,000 sources of nine equal documents each: three levels, and 0.6 or 1.2 copies expected of every one.
    docs = spark.range(18_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2000).cast("string").alias("source"), F.lit("w").alias("text"))
    plan = copies(docs, weights=(1, 2)).withColumn("place", F.pmod(F.xxhash64(F.lit(7), "doc_id", "size"), F.lit(3)))
    plan = plan.withColumn("rank", F.row_number().over(Window.partitionBy("source", "place").orderBy(F.xxhash64(F.lit(7), "doc_id", "size").desc())))
    # The greatest hash of a block is the last to meet the others, so it is carried most often.
    last = plan.where("rank = 1").agg(F.avg("copies"), F.avg(F.col("target") / F.col("source_size"))).first()
    assert last[0] == pytest.approx(last[1], abs=0.02)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "a", ""), (3, "a", "x y"), (3, "a", "x y"), (None, "b", "z"), (4, "", "q r s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("clash")).withColumn("size", F.lit("clash"))
    plan = copies(docs).collect()
    assert sum(r.n_rows for r in plan) == 7
    assert {r.copies * r.size for r in plan if r.doc_id in (1, 2)} == {0}
    taken = mix(docs)
    assert taken.columns == ["doc_id", "source", "text", "size", "copies"]
    assert copies(docs.limit(0)).count() == 0 and mix(docs.limit(0)).count() == 0
