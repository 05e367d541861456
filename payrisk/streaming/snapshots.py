"""Versioned tables for exactly-once ``foreachBatch`` sinks.

A replayed batch overwrites its own version ``v=<batch_id>``, so the result does
not depend on retries. A large table's version holds only what its batch added,
and ``merged`` brings all of them together on reading; a small table's version
(``replace_by_key``) holds the whole table after that batch. Listing uses the Hadoop FileSystem API, so
any shared file system (HDFS, object stores, NFS) works.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, table_dir: str) -> list:
    """Committed versions (folders with a success marker), ascending."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS)):
                out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, table_dir: str, before: Optional[int] = None) -> Optional[DataFrame]:
    """The newest committed version (strictly before ``before`` when given)."""
    vs = [v for v in versions(spark, table_dir) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(f"{table_dir}/v={vs[-1]}")


def commit(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write the merged table as version ``batch_id`` (overwriting a partial attempt)."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")


def merged(spark: SparkSession, table_dir: str, merge: Callable[[DataFrame], DataFrame]) -> Optional[DataFrame]:
    """All committed versions as one table.

    ``merge`` must be idempotent and order-independent (for example a
    latest-by-key or max-by aggregate).
    """
    vs = versions(spark, table_dir)
    return merge(spark.read.parquet(*[f"{table_dir}/v={v}" for v in vs])) if vs else None


def replace_by_key(
    spark: SparkSession,
    table_dir: str,
    batch_id: int,
    batch: DataFrame,
    keys: list,
) -> DataFrame:
    """Rows of the batch replace rows with the same keys; other rows stay."""
    prev = latest(spark, table_dir, before=batch_id)
    merged = batch if prev is None else prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    commit(merged, table_dir, batch_id)
    return spark.read.parquet(f"{table_dir}/v={batch_id}")
