"""Audit jobs over the raw payments table.

The audit decides which columns a model may use: it profiles every column,
counts repeats, shows the class imbalance, and collects evidence that the
typology, proxy label, score and trace text leak the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import profile as P
from payrisk.roles import HEAVY_TEXT, ROW_ID
from payrisk.session import reports_dir
from payrisk.sources.files import write_reports
from payrisk.sources.tables import read_payments


def _payments(spark, data_dir, columns=None):
    return read_payments(spark, data_dir, columns)


def audit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every payments column except the row identity.

    Writes the rest of the audit as reports, one for each of the jobs below.
    """
    df = _payments(spark, data_dir)
    P.check_schema(df)
    evidence = [dataset_shape, duplicate_counts, class_balance, target_rate_by_typology, target_rate_by_category, label_crosstab, score_leakage,
                categorical_levels, identifier_cardinality, temporal_coverage, describe_amount_by_class, class_histogram, audit_metadata_text]
    write_reports(reports_dir(spark, data_dir), {job.__name__: job(spark, data_dir) for job in evidence})
    return P.profile_columns(df, [c for c in df.columns if c != ROW_ID], exact=True)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with approximate distinct counts and medians, for large tables."""
    df = _payments(spark, data_dir)
    return P.profile_columns(df, [c for c in df.columns if c != ROW_ID], exact=False)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_shape(_payments(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _payments(spark, data_dir)
    loaded = [c for c in df.columns if c not in (ROW_ID, HEAVY_TEXT)]
    return P.duplicate_counts(df, loaded, ignore="step")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_balance(_payments(spark, data_dir, ["isMoneyLaundering"]))


def target_rate_by_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _payments(spark, data_dir, ["laundering_typology", "isMoneyLaundering"])
    return P.target_rate_by(df, "laundering_typology")


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _payments(spark, data_dir, ["category", "isMoneyLaundering"])
    g = P.target_rate_by(df, "category")
    from payrisk.operators.metrics import competition_rank

    return g.withColumn("rate_rank", competition_rank("positive_rate"))


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_crosstab(_payments(spark, data_dir, ["isFraud", "isMoneyLaundering"]))


def score_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.score_leakage(_payments(spark, data_dir, ["fraud_probability", "isMoneyLaundering"]))


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.categorical_levels(_payments(spark, data_dir, ["type", "category", "isMoneyLaundering"]))


def identifier_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.identifier_cardinality(_payments(spark, data_dir, ["nameOrig", "nameDest"]))


def identifier_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.identifier_cardinality(_payments(spark, data_dir, ["nameOrig", "nameDest"]), exact=False)


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.temporal_coverage(_payments(spark, data_dir, ["step", "hour", "month", "day_of_week"]))


def describe_amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_by_class(_payments(spark, data_dir, ["amount", "isMoneyLaundering"]))


def describe_amount_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_by_class(_payments(spark, data_dir, ["amount", "isMoneyLaundering"]), exact=False)


def audit_metadata_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace-text audit on the 200 earliest-arrived payments."""
    return P.audit_text(_payments(spark, data_dir, [ROW_ID, HEAVY_TEXT]), limit=200)


def audit_metadata_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace-text audit over every payment."""
    return P.audit_text(_payments(spark, data_dir, [ROW_ID, HEAVY_TEXT]), limit=None)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_histogram(_payments(spark, data_dir, ["amount", "isMoneyLaundering"]))
