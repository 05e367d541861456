"""Streaming jobs run over a data folder until every available input is processed.

Each reads its table, one Parquet file or a folder of them, as a file stream, runs with an ``availableNow`` trigger, and returns the table the
stream maintains. State lives below the shared checkpoint folder, keyed by the
data folder, so a second run resumes and processes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.plans.common import current_decision
from payrisk.plans.training import frozen_model
from payrisk.session import data_key, work_dir
from payrisk.sources.tables import read_checksums, read_payments, read_table, table_path
from payrisk.streaming import jobs

#: Bytes of new files in a micro-batch: each batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(BATCH_BYTES))
    path = table_path(data_dir, name)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory():
        return stream.parquet(path)
    # A stream watches a folder, so a single file is picked out of the one it lies in.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _state(spark: SparkSession, data_dir: str, job: str) -> str:
    return work_dir(spark, "streams", data_key(data_dir), job)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest landing deliveries; returns the payments table so far."""
    state = _state(spark, data_dir, "feed_ingest")
    q = jobs.feed_ingest(spark, _stream(spark, data_dir, "feed_files"), read_checksums(spark, data_dir), state)
    q.awaitTermination()
    return jobs.ingested_payments(spark, read_table(spark, data_dir, "payments"), state)


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously monitor delivered scores at the frozen threshold."""
    state = _state(spark, data_dir, "score_monitor")
    q = jobs.score_monitor(spark, _stream(spark, data_dir, "model_scores"), state)
    q.awaitTermination()
    d = current_decision(spark, data_dir)
    return jobs.monitor_counts(spark, read_payments(spark, data_dir, ["row_id", "isMoneyLaundering"]), state, d.selected_threshold)


def stream_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level and positive counts per payment month."""
    state = _state(spark, data_dir, "level_counts")
    q = jobs.level_counts(spark, _stream(spark, data_dir, "payments"), state)
    q.awaitTermination()
    return jobs.current_level_counts(spark, state)


def stream_payment_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments as deliveries land, labelled or not, so that reviewers see alerts at once."""
    state = _state(spark, data_dir, "payment_screening")
    model, threshold = frozen_model(spark, data_dir)
    deliveries = _stream(spark, data_dir, "feed_files")
    jobs.payment_screening(spark, deliveries, read_checksums(spark, data_dir), model, threshold, state).awaitTermination()
    return jobs.screened_payments(spark, read_table(spark, data_dir, "payments", ["row_id"]), state)
