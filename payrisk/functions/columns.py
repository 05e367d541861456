"""Scalar column expressions: missing-value handling, safe arithmetic, features.

Everything here returns a ``Column`` built from Spark SQL functions, so it
compiles into whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """NaN means missing: turn it into SQL NULL."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c: Column) -> Column:
    """Infinities and NaN become NULL; finite values and NULL pass through."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def scrub_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column of ``df``."""
    cols = {
        f.name: nan_to_null(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(cols) if cols else df


def scrub_non_finite(df: DataFrame, columns=None) -> DataFrame:
    """Replace +/-infinity and NaN by NULL in the floating-point columns."""
    names = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({c: finite_or_null(F.col(c)) for c in names}) if names else df


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den; 0 when the denominator is missing, zero or negative."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def zero_flag(x: Column) -> Column:
    """1 when x equals zero, else 0 (a missing x gives 0)."""
    return F.when(x == 0, F.lit(1)).otherwise(F.lit(0))


def clipped_log(x: Column) -> Column:
    """ln(1 + max(x, 0)); a missing x stays missing.

    ``greatest`` would skip NULLs, so the clip is written as a CASE.
    """
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def pct(part: Column, whole: Column, digits=None) -> Column:
    """100 * part / whole, 0 when whole is 0, optionally rounded half-up."""
    v = F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))
    return F.round(v, digits) if digits is not None else v


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 on a zero or missing denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (NULL counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def joined_sorted_ints(c: Column) -> Column:
    """Distinct integers of a group, ascending, as text joined by ', '."""
    return F.array_join(F.transform(F.array_sort(F.collect_set(c)), lambda v: v.cast("string")), ", ")


def rows_of(names, rows) -> Column:
    """An array of structs with field ``names``, one struct per tuple of Columns.

    ``F.inline`` over it turns one aggregated row into several named rows.
    """
    return F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, row)]) for row in rows])


def literal_table(spark, name: str, values, type_name: str = "string"):
    """A one-column table of ``values`` built from literals: no scan and no Python rows.

    Joined to an aggregate, it keeps a row for every expected key, and its
    size is known to the planner.
    """
    return spark.range(1).select(F.explode(F.array(*[F.lit(v).cast(type_name) for v in values])).alias(name))
