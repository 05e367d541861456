"""Seeded hash order and ranks/running totals that scale past one partition.

Every random draw in the package is a function of ``md5(seed:purpose:row_id)``,
so draws ignore partitioning and can be repeated by any SQL engine. A
different ``purpose`` per use keeps draws independent.

Ranking a whole class, or accumulating counts over a whole score range, with a
plain window would put one group into a single task. The helpers here cut the
ordered key space into buckets that are monotone in the sort order, total each
bucket, turn the totals into offsets (a tiny table), and window only within a
(group, bucket), so no task sees more than one bucket.
"""

from __future__ import annotations

import math
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import work_dir

UNBOUNDED = Window.unboundedPreceding


def hash_order(seed: int, purpose: str, id_col: str = "row_id") -> Column:
    """Hex MD5 of ``seed:purpose:id``; sorting by it is a seeded shuffle."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), F.col(id_col).cast("string")))


def prefix_digits(rows: int, rows_per_bucket: int = 100_000) -> int:
    """Hex digits of hash prefix so that a bucket holds about ``rows_per_bucket`` rows."""
    if rows <= rows_per_bucket:
        return 0
    return min(8, max(1, math.ceil(math.log(rows / rows_per_bucket, 16))))


def hash_bucket(hash_col: Column, digits: int) -> Column:
    """Leading ``digits`` hex characters of a hash as a number (monotone in the hash)."""
    if digits <= 0:
        return F.lit(0).cast("bigint")
    return F.conv(F.substring(hash_col, 1, digits), 16, 10).cast("bigint")


def bucket_offsets(df: DataFrame, keys: Sequence[str], bucket: str, values: Sequence[str]) -> DataFrame:
    """Per (keys, bucket): the sum of ``values`` over all earlier buckets.

    The input has at most (groups x buckets) rows after the aggregate, so the
    window over ``keys`` is small.
    """
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(UNBOUNDED, -1)
    return totals.select(
        *keys, bucket,
        *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_off_{v}") for v in values],
    )


def ranked(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col`` within ``keys`` by ``order``.

    ``bucket`` must be non-decreasing in ``order``. Rows are windowed only
    within (keys, bucket); bucket offsets make the ranks global per group.
    """
    keys = list(keys)
    d = df.withColumn("_bucket", bucket).withColumn("_one", F.lit(1).cast("bigint"))
    offs = bucket_offsets(d, keys, "_bucket", ["_one"])
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        d.join(offs, keys + ["_bucket"])
        .withColumn(rank_col, (F.col("_off__one") + F.row_number().over(w)).cast("bigint"))
        .drop("_bucket", "_one", "_off__one")
    )


def in_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``_bucket``: the number of its range in ``order``, rising, equal rows sharing one.

    Spark samples the ranges and sizes them by the data. The rows are written to the shared
    folder once, so every later use sees the same ranges.
    """
    path = work_dir(df.sparkSession, "ranges", uuid.uuid4().hex)
    ranged = df.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def running_totals_desc(df: DataFrame, keys: Sequence[str], score: str, values: Sequence[str]) -> DataFrame:
    """Inclusive running sums of ``values`` in descending ``score`` order per group.

    ``df`` has one row per (keys, score). Adds ``cum_<v>`` = sum of v over rows
    of the group whose score is >= this row's score, and ``_bucket``, the row's range.
    """
    keys = list(keys)
    d = in_ranges(df, *map(F.col, keys), F.col(score).desc())
    offs = bucket_offsets(d, keys, "_bucket", values)
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(score).desc()).rowsBetween(UNBOUNDED, 0)
    out = d.join(offs, keys + ["_bucket"])
    out = out.withColumns({f"cum_{v}": F.col(f"_off_{v}") + F.sum(v).over(w) for v in values})
    return out.drop(*[f"_off_{v}" for v in values])


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over all rows earlier in ``order_col`` order.

    Each range's maximum is a tiny table whose running maximum gives the carry-in,
    and a window runs only within a range.
    """
    d = in_ranges(df, F.col(order_col))
    per = d.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    carry = per.select("_bucket", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(UNBOUNDED, -1)).alias("_carry"))
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(UNBOUNDED, -1)
    out = d.join(carry, "_bucket").withColumn("_inner", F.max(value_col).over(w))
    # The greater of the two, or the one that is not null.
    return out.withColumn(out_col, F.greatest("_carry", "_inner")).drop("_bucket", "_carry", "_inner")
