"""Intermediate tables in the cluster's shared folder, and table readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from payrisk.session import work_dir
from payrisk.sources.tables import table_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps start from files that outlive executors.

    Each call writes a folder of its own below the shared checkpoint folder. The
    returned DataFrame reads from it, so it is left for the cluster's own clean-up.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(*columns) if columns else df
