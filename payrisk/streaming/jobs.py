"""The four streaming jobs.

* ``feed_ingest``: landing deliveries (binary-file layout) arrive as a stream;
  each micro-batch is verified, parsed and quarantined like the batch ingest,
  and its winning lines are added to the winners, of which reading takes one per ``row_id``
  (latest delivery, then path, then line wins). The payments table is the
  stored payments overlaid with the winners, identical to the batch ingest
  whatever the batching.
* ``score_monitor``: model scores arrive as a stream; the latest score per
  (model, set, row) is kept, so repeated or re-scored deliveries replace and
  never add; counts at the frozen threshold are derived from that table.
* ``level_counts``: payments arrive as a stream; Spark's stateful aggregation
  keeps counts per (month, column, level), late rows included.
* ``payment_screening``: landing deliveries arrive as a stream and a frozen model
  scores their good lines at once. Each micro-batch only adds its own files
  (scores, alerts, bad lines); the latest line per ``row_id`` is chosen on reading.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.columns import count_if
from payrisk.operators.engineering import engineer_features
from payrisk.operators.models import score
from payrisk.operators.scoring import predicted
from payrisk.sources import landing as L
from payrisk.streaming import snapshots as S
from payrisk.roles import ROW_ID, SAFE_FEATURES, TARGET


def _start(df: DataFrame, fn, checkpoint: str, once: bool, name: str, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(fn)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def feed_ingest(
    spark: SparkSession,
    deliveries: DataFrame,
    checksums: DataFrame,
    state_dir: str,
    once: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of deliveries; winners and quarantine go to ``state_dir``."""
    winners_dir = f"{state_dir}/winners"
    quarantine_dir = f"{state_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        verified = L.verify_landing_files(batch, checksums)
        recs = L.records(batch).persist()
        report = L.header_report(recs, verified)
        lines = L.checked_lines(recs, report).persist()
        L.quarantine(lines).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        fresh = L.latest_lines(L.typed_good_lines(lines))
        S.commit(fresh, winners_dir, batch_id)
        lines.unpersist()
        recs.unpersist()

    return _start(deliveries, handle, f"{state_dir}/checkpoint", once, "feed_ingest")


def _keep_latest_line(df: DataFrame) -> DataFrame:
    values = [c for c in df.columns if c not in (ROW_ID, "k")]
    return df.groupBy(ROW_ID).agg(
        F.max_by(F.struct(*values), "k").alias("v"), F.max("k").alias("k")
    ).select(ROW_ID, "v.*", "k")


def ingested_payments(spark: SparkSession, payments: DataFrame, state_dir: str) -> DataFrame:
    """Stored payments overlaid with the winners committed so far."""
    winners = S.merged(spark, f"{state_dir}/winners", _keep_latest_line)
    if winners is None:
        return payments.select(*L.PAYMENT_COLUMNS)
    return L.upsert(payments, winners)


def ingest_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine")


def score_monitor(spark: SparkSession, scores: DataFrame, state_dir: str, once: bool = True) -> StreamingQuery:
    """Start keeping the latest score per (model_name, eval_set, row_id)."""
    latest_dir = f"{state_dir}/latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select("model_name", "eval_set", ROW_ID, "risk_score", "scored_at")
        S.commit(_keep_latest_score(slim), latest_dir, batch_id)

    return _start(scores, handle, f"{state_dir}/checkpoint", once, "score_monitor")


def _keep_latest_score(df: DataFrame) -> DataFrame:
    return df.groupBy("model_name", "eval_set", ROW_ID).agg(
        F.max_by("risk_score", "scored_at").alias("risk_score"), F.max("scored_at").alias("scored_at")
    )


def monitor_counts(spark: SparkSession, payments: DataFrame, state_dir: str, threshold: float) -> DataFrame:
    """Scored rows, alerts, confirmed alerts and positives per model and set."""
    latest = S.merged(spark, f"{state_dir}/latest", _keep_latest_score)
    schema = "model_name string, eval_set string, scored bigint, alerts bigint, confirmed bigint, positives bigint"
    if latest is None:
        return spark.createDataFrame([], schema)
    s = latest.where(F.col("risk_score").isNotNull() & ~F.isnan("risk_score"))
    lab = payments.select(ROW_ID, F.col(TARGET).cast("int").alias("y")).where(F.col("y").isNotNull())
    j = s.join(lab, ROW_ID)
    alert = F.col("risk_score") >= F.lit(float(threshold))
    return j.groupBy("model_name", "eval_set").agg(
        F.count(F.lit(1)).alias("scored"),
        count_if(alert).alias("alerts"),
        count_if(alert & (F.col("y") == 1)).alias("confirmed"),
        count_if(F.col("y") == 1).alias("positives"),
    )


def level_counts(spark: SparkSession, payments: DataFrame, state_dir: str, once: bool = True) -> StreamingQuery:
    """Start running counts per (month, column_name, level) of type and category."""
    pairs = F.array(
        F.struct(F.lit("type").alias("column_name"), F.col("type").alias("level")),
        F.struct(F.lit("category").alias("column_name"), F.col("category").alias("level")),
    )
    long = payments.select("month", F.inline(pairs), F.col(TARGET).alias("y")).where(F.col("level").isNotNull())
    counts = long.groupBy("month", "column_name", "level").agg(
        F.count(F.lit(1)).alias("count"),
        count_if(F.col("y") == 1).alias("positives"),
        count_if(F.col("y").isNull()).alias("unlabelled"),
    )
    table_dir = f"{state_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both uses of the batch would run its aggregation anew.
        batch.persist()
        S.replace_by_key(spark, table_dir, batch_id, batch, ["month", "column_name", "level"])
        batch.unpersist()

    return _start(counts, handle, f"{state_dir}/checkpoint", once, "level_counts", mode="update")


def current_level_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    t = S.latest(spark, f"{state_dir}/counts")
    if t is None:
        return spark.createDataFrame([], "month int, column_name string, level string, count bigint, positives bigint, unlabelled bigint")
    return t


SCREENED = "row_id bigint, k struct<modificationTime: timestamp, path: string, record: bigint>, risk_score double, predicted_label int"


def payment_screening(
    spark: SparkSession,
    deliveries: DataFrame,
    checksums: DataFrame,
    model: PipelineModel,
    threshold: float,
    state_dir: str,
    once: bool = True,
) -> StreamingQuery:
    """Start scoring delivered payments with ``model``; an alert is a score at or above ``threshold``.

    Per micro-batch, ``scores``, ``alerts`` and ``quarantine`` below ``state_dir`` get one
    folder, which a replay after a restart writes anew. Nothing is fitted, and only the
    safe features of a line reach the model, so labels and accounts never change a score.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = L.records(batch).persist()
        report = L.header_report(recs, L.verify_landing_files(batch, checksums))
        lines = L.checked_lines(recs, report)
        L.quarantine(lines).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}")
        fresh = L.latest_lines(L.typed_good_lines(lines)).select(ROW_ID, "k", *SAFE_FEATURES)
        scores = score(model, engineer_features(fresh), keep=(ROW_ID, "k"))
        path = f"{state_dir}/scores/batch={batch_id}"
        scores.withColumn("predicted_label", predicted(F.col("risk_score"), threshold)).write.mode("overwrite").parquet(path)
        alerts = spark.read.schema(SCREENED).parquet(path).where("predicted_label = 1")
        alerts.select(ROW_ID, "k.path", "risk_score").write.mode("overwrite").parquet(f"{state_dir}/alerts/batch={batch_id}")
        recs.unpersist()

    return _start(deliveries, handle, f"{state_dir}/checkpoint", once, "payment_screening")


def screened_payments(spark: SparkSession, payments: DataFrame, state_dir: str) -> DataFrame:
    """Each delivered payment's latest good line: its file, whether ``payments`` lacks it, score and alert flag."""
    if not S.exists(spark, f"{state_dir}/scores"):
        return spark.createDataFrame([], "row_id bigint, path string, is_new boolean, risk_score double, predicted_label int")
    found = spark.read.schema(SCREENED).parquet(f"{state_dir}/scores")
    last = found.groupBy(ROW_ID).agg(F.max_by(F.struct("k.path", "risk_score", "predicted_label"), "k").alias("v"))
    known = payments.select(ROW_ID).join(last.select(ROW_ID), ROW_ID, "left_semi").distinct().withColumn("_known", F.lit(True))
    return last.join(known, ROW_ID, "left").select(
        ROW_ID, "v.path", F.col("_known").isNull().alias("is_new"), "v.risk_score", "v.predicted_label")
