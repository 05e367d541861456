"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from payrisk.plans import streams
from payrisk.sources.tables import read_table
from payrisk.streaming import jobs, snapshots
from tests.compare import assert_same_rows


def _write_parts(df, folder, key, parts):
    """Write ``df`` as ``parts`` Parquet files split on ``key`` ranges."""
    rows = df.orderBy(key).collect()
    size = max(1, -(-len(rows) // parts))
    for i in range(0, len(rows), size):
        chunk = df.sparkSession.createDataFrame(rows[i:i + size], df.schema)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i // size:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_level_counts_resume_without_double_counting(spark, data_root):
    data_dir = f"{data_root}/odd"
    pay = read_table(spark, data_dir, "payments").select("row_id", "type", "category", "month", "isMoneyLaundering")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    _write_parts(pay.where(F.col("row_id") % 2 == 0), f"{landing}/a", "row_id", 3)
    jobs.level_counts(spark, _stream(spark, landing, pay.schema), state).awaitTermination()
    # A restart over the same files must not count them again.
    jobs.level_counts(spark, _stream(spark, landing, pay.schema), state).awaitTermination()
    _write_parts(pay.where(F.col("row_id") % 2 == 1), f"{landing}/b", "row_id", 2)
    jobs.level_counts(spark, _stream(spark, landing, pay.schema), state).awaitTermination()
    got = jobs.current_level_counts(spark, state)
    pairs = F.array(
        F.struct(F.lit("type").alias("column_name"), F.col("type").alias("level")),
        F.struct(F.lit("category").alias("column_name"), F.col("category").alias("level")),
    )
    want = (
        pay.select("month", F.inline(pairs), F.col("isMoneyLaundering").alias("y"))
        .where(F.col("level").isNotNull())
        .groupBy("month", "column_name", "level")
        .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col("y") == 1).alias("positives"),
             F.count_if(F.col("y").isNull()).alias("unlabelled"))
    )
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()], want.columns)


def test_score_monitor_replaces_rescored_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    scores = read_table(spark, data_dir, "model_scores")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    _write_parts(scores, landing, "scored_at", 4)
    jobs.score_monitor(spark, _stream(spark, landing, scores.schema), state).awaitTermination()
    pay = read_table(spark, data_dir, "payments").select("row_id", "isMoneyLaundering")
    got = jobs.monitor_counts(spark, pay, state, 0.5)
    latest = scores.groupBy("model_name", "eval_set", "row_id").agg(F.max_by("risk_score", "scored_at").alias("s"))
    j = latest.where(F.col("s").isNotNull() & ~F.isnan("s")).join(pay.where(F.col("isMoneyLaundering").isNotNull()), "row_id")
    want = j.groupBy("model_name", "eval_set").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("s") >= 0.5).alias("alerts"),
        F.count_if((F.col("s") >= 0.5) & (F.col("isMoneyLaundering") == 1)).alias("confirmed"),
        F.count_if(F.col("isMoneyLaundering") == 1).alias("positives"),
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], want.columns)


def test_a_table_may_be_a_folder_of_files(spark, data_root, tmp_path):
    names = ["payments", "model_scores", "model_decisions", "feed_files", "file_checksums"]
    for name in names:
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_level_counts, streams.stream_score_monitor, streams.stream_feed_ingest):
        got, want = job(spark, str(tmp_path)), job(spark, f"{data_root}/sf0.001")
        assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), job


def test_small_files_share_a_micro_batch(spark, data_root, tmp_path):
    read_table(spark, f"{data_root}/sf0.001", "payments").repartition(5).write.parquet(f"{tmp_path}/payments.parquet")
    streams.stream_level_counts(spark, str(tmp_path))
    assert snapshots.versions(spark, streams._state(spark, str(tmp_path), "level_counts") + "/counts") == [0]


def test_a_micro_batch_writes_only_its_own_scores(spark, tmp_path):
    schema = "model_name string, eval_set string, row_id long, risk_score double, scored_at long"
    for part in range(3):
        rows = [("m", "test", i, part / 10, part) for i in range(part * 5, part * 5 + 10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{part}")
    source = _stream(spark, f"{tmp_path}/in", spark.read.parquet(f"{tmp_path}/in/0").schema)
    jobs.score_monitor(spark, source, f"{tmp_path}/state").awaitTermination()
    written = [spark.read.parquet(f"{tmp_path}/state/latest/v={v}").count() for v in snapshots.versions(spark, f"{tmp_path}/state/latest")]
    assert written == [10, 10, 10]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "row_id long, isMoneyLaundering int")
    assert [tuple(r) for r in jobs.monitor_counts(spark, labels, f"{tmp_path}/state", 0.1).collect()] == [("m", "test", 20, 15, 8, 10)]
