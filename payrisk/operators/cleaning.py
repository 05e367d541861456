"""Cleaning: the allow-list projection, unlabelled rows and repeated payments.

Only the nine safe features, the target and the row identity survive. Rows
equal in all ten modelled columns collapse to the lowest ``row_id``; the
collapse is an aggregate, so copies combine map-side before any shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, rows_of
from payrisk.roles import (
    CATEGORICAL, IDENTIFIERS, LEAKAGE, ROW_ID, SAFE_FEATURES, SIMULATION_INDEX, TARGET,
    feature_group, role_of,
)

FORBIDDEN = LEAKAGE + IDENTIFIERS + (SIMULATION_INDEX,)
CLEAN_COLUMNS = (ROW_ID,) + SAFE_FEATURES + (TARGET,)


class LeakageError(ValueError):
    """A leaking or identifying column reached a modelling table."""


def assert_no_leakage(columns: Sequence[str], forbidden: Sequence[str] = FORBIDDEN) -> None:
    found = sorted(set(columns) & set(forbidden))
    if found:
        raise LeakageError(f"leakage or identifier columns present: {found}")


def column_role_report(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Role, keep/exclude decision and feature group of every column."""
    rows = []
    for c in columns:
        role = role_of(c)
        rows.append((c, role, "keep" if role in ("identity", "target", "feature") else "exclude", feature_group(c)))
    return spark.createDataFrame(rows, "column_name string, role string, decision string, feature_group string")


def select_safe(df: DataFrame) -> DataFrame:
    """Allow-list projection to the row identity, safe features and target."""
    return df.select(*CLEAN_COLUMNS)


def drop_unlabelled(df: DataFrame, target: str = TARGET) -> DataFrame:
    return df.where(F.col(target).isNotNull()).withColumn(target, F.col(target).cast("int"))


def deduplicate(df: DataFrame, columns: Sequence[str] = SAFE_FEATURES + (TARGET,)) -> DataFrame:
    """Keep the lowest ``row_id`` of rows equal in ``columns`` (NULL equals NULL)."""
    return df.groupBy(*columns).agg(F.min(ROW_ID).alias(ROW_ID)).select(*CLEAN_COLUMNS)


def clean_payments(payments: DataFrame) -> DataFrame:
    """The modelling table: labelled, safe columns only, repeats collapsed."""
    out = deduplicate(select_safe(drop_unlabelled(payments)))
    assert_no_leakage(out.columns)
    return out


def missing_report(clean: DataFrame, features: Sequence[str] = SAFE_FEATURES) -> DataFrame:
    """Missing count per safe feature and how it will be handled."""
    agg = clean.agg(*[count_if(F.col(c).isNull()).alias(c) for c in features])
    def handling(c):
        return "one-hot (missing becomes all zeros)" if c in CATEGORICAL else "median imputation (fitted on train)"
    rows = rows_of(["feature", "missing_count", "handling"], [(F.lit(c), F.col(c), F.lit(handling(c))) for c in features])
    return agg.select(F.inline(rows))


def cleaning_summary(payments: DataFrame) -> DataFrame:
    """What cleaning removed and kept, from one grouped pass over the raw rows.

    Raw rows are grouped on the ten modelled columns (unlabelled rows form
    their own groups); each labelled group becomes one cleaned row.
    """
    cols = list(SAFE_FEATURES) + [TARGET]
    g = payments.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    y = F.col(TARGET)
    s = g.agg(
        F.sum("_c").cast("bigint").alias("rows_in_raw_dataset"),
        F.coalesce(F.sum(F.when(y.isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("rows_removed_missing_target"),
        F.coalesce(F.sum(F.when(y.isNotNull(), F.col("_c") - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows_removed"),
        count_if(y.isNotNull()).alias("rows_in_cleaned_dataset"),
        count_if(y == 0).alias("normal_transactions"),
        count_if(y == 1).alias("laundering_transactions"),
    )
    return s.select(
        F.coalesce("rows_in_raw_dataset", F.lit(0).cast("bigint")).alias("rows_in_raw_dataset"),
        "rows_removed_missing_target", "duplicate_rows_removed", "rows_in_cleaned_dataset",
        F.lit(len(SAFE_FEATURES) + 1).alias("columns_in_cleaned_dataset"),
        F.lit(len(LEAKAGE)).alias("columns_excluded_for_leakage"),
        F.lit(len(IDENTIFIERS)).alias("columns_excluded_as_identifiers"),
        "normal_transactions", "laundering_transactions",
        F.round(
            F.when(F.col("rows_in_cleaned_dataset") > 0, 100.0 * F.col("laundering_transactions") / F.col("rows_in_cleaned_dataset")).otherwise(0.0), 6
        ).alias("positive_rate_percent"),
    )
