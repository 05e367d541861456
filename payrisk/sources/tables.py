"""Readers for the payment-monitoring tables stored as Parquet.

Readers select only the columns a job needs, so Parquet column pruning reaches
the scan, and turn floating-point NaN into NULL on read: every report treats
NaN as missing.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import scrub_nan


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Optional[Iterable[str]] = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_payments(spark: SparkSession, data_dir: str, columns: Optional[Iterable[str]] = None) -> DataFrame:
    """The raw payments table (all columns unless ``columns`` is given), NaN as NULL."""
    return scrub_nan(read_table(spark, data_dir, "payments", columns))


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "model_scores",
        ["row_id", "model_name", "eval_set", "risk_score", "scored_at"],
    )


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_decisions")


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files", ["path", "modificationTime", "length", "content"])


def read_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_checksums", ["path", "expected_md5", "expected_bytes", "published_at"])


def decision_in_force(decisions: DataFrame) -> DataFrame:
    """The one decision row with the latest ``decided_at`` (ties: highest id)."""
    latest = decisions.agg(
        F.max_by(F.struct(*decisions.columns), F.struct("decided_at", "decision_id")).alias("d")
    )
    return latest.select("d.*")
