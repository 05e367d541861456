"""File sources and sinks: typed CSV scans, stage tables and evidence reports.

* ``read_transactions``: raw payments CSV with a typed schema in the file's
  own header order, doubled-quote escapes, and the heavy text column skipped unless
  asked for. ``import_export`` loads one such file with lasting row identities.
* ``write_stage`` / ``read_stage``: Parquet tables between steps, optionally
  partitioned (the split table by ``split``, so each split is pruned on read).
  Write errors raise; there is no silent fallback to another format.
* ``write_report`` / ``read_report``: small named CSV evidence tables.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import scrub_nan
from payrisk.roles import EXPECTED_COLUMNS, HEAVY_TEXT, PAYMENT_TYPES
from payrisk.sources.quoted_csv import read_records


class MissingInputError(FileNotFoundError):
    """A required input file or folder does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.globStatus(p) is not None and len(fs.globStatus(p)) > 0


def _header(records: DataFrame) -> list[str]:
    """Column names of the first record; a mark of the byte order is not part of them."""
    first = records.where("number = 0").agg(F.min("record")).first()[0] or ""
    return next(csv.reader(io.StringIO(first.lstrip("\ufeff").rstrip("\r"))), [])


def _typed(records: DataFrame, header: list[str]) -> DataFrame:
    """``file``, ``number`` and the fields of each record under the header's names; a value of the wrong type fails the job."""
    schema = ", ".join(f"`{h}` {PAYMENT_TYPES.get(h, 'string')}" for h in header)
    row = F.from_csv(F.regexp_replace("record", "\r$", ""), schema, {"mode": "FAILFAST", "escape": '"', "nanValue": "nan"})
    rows = records.where((F.col("number") > 0) & ~F.col("record").isin("", "\r")).select("file", "number", row.alias("row"))
    return rows.select("file", "number", "row.*")


def read_transactions(
    spark: SparkSession,
    path: str,
    columns: Optional[Iterable[str]] = None,
    limit: Optional[int] = None,
    include_metadata: bool = False,
) -> DataFrame:
    """Typed scan of raw payments CSV files sharing one header; large files are read by many tasks."""
    if not _exists(spark, path):
        raise MissingInputError(path)
    records = read_records(spark, path)
    header = _header(records)
    wanted = list(columns) if columns is not None else [
        h for h in header if include_metadata or h != HEAVY_TEXT
    ]
    df = scrub_nan(_typed(records, header).select(*wanted))
    return df.limit(limit) if limit is not None else df


def import_export(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load one raw CSV export as the payments table, written to ``out``/payments.

    ``row_id`` is the record's position after the header, from 1, so loading again gives
    the same ids. Columns are matched by name; the heavy text column is not loaded. Fails if the
    file or an expected column is missing or a value does not fit its type; unexpected
    columns are listed in the report ``unexpected_columns``.
    """
    if not _exists(spark, path):
        raise MissingInputError(path)
    records = read_records(spark, path)
    header = _header(records)
    missing = [c for c in EXPECTED_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"the export lacks the columns {missing}")
    unexpected = [(h,) for h in header if h not in EXPECTED_COLUMNS]
    write_report(spark.createDataFrame(unexpected, "column_name string"), out, "unexpected_columns")
    wanted = [c for c in EXPECTED_COLUMNS if c != HEAVY_TEXT]
    rows = scrub_nan(_typed(records, header).select(F.col("number").alias("row_id"), *wanted))
    write_stage(rows, f"{out}/payments")
    return read_stage(spark, f"{out}/payments")


def write_stage(df: DataFrame, path: str, partition_by: Optional[Iterable[str]] = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Parquet stage table, else its ``.csv`` twin; a missing stage is an error."""
    if _exists(spark, path):
        return spark.read.parquet(path)
    twin = path[:-8] + ".csv" if path.endswith(".parquet") else path + ".csv"
    if _exists(spark, twin):
        return spark.read.option("header", True).option("inferSchema", True).csv(twin)
    raise MissingInputError(path)


def write_report(df: DataFrame, report_dir: str, name: str) -> None:
    """A small evidence table as one headed CSV file (reports are aggregates)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{report_dir}/{name}")


def write_reports(report_dir: str, reports: dict) -> None:
    """Several evidence tables, {name: DataFrame}, side by side."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda r: write_report(r[1], report_dir, r[0]), reports.items()))


def read_report(spark: SparkSession, report_dir: str, name: str) -> Optional[DataFrame]:
    path = f"{report_dir}/{name}"
    if not _exists(spark, path):
        return None
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def with_row_identity(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Give a keyless table a unique ``row_id`` (persist it before use)."""
    return df.withColumn(id_col, F.monotonically_increasing_id())
