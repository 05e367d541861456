"""Preparation jobs: cleaning, feature engineering, splitting and fitted statistics.

The chain is one lazy plan: scan (only the needed columns) -> allow-list
projection -> label filter -> repeat collapse (aggregate) -> feature
projection -> exact stratified split. Fitted statistics use training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cleaning as C
from payrisk.operators import engineering as E
from payrisk.operators import metrics as M
from payrisk.operators import preprocess as T
from payrisk.operators import splitting as X
from payrisk.operators.profile import check_schema, class_balance
from payrisk.roles import CATEGORICAL, NUMERIC_FEATURES, TARGET
from payrisk.session import data_key, reports_dir, work_dir
from payrisk.sources.files import write_reports, write_stage
from payrisk.sources.tables import read_payments, table_path

SEED = 42


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_payments(spark, data_dir)
    check_schema(raw)
    return C.clean_payments(raw)


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.engineer_features(cleaned(spark, data_dir))


def split_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Engineered payments with their ``split``."""
    return X.stratified_split(engineered(spark, data_dir), TARGET, seed)


def split_stage(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The split table written once per dataset and seed, partitioned by ``split``.

    Jobs that read the split many times (fits, folds, explanations) read this
    table instead of recomputing the ranking; a filter on ``split`` prunes to
    one partition folder, and the written table cuts the lineage. The folder
    name carries the payments file's size and modification time, so new data
    gets a new split.
    """
    return _written_once(spark, data_dir, f"splits-{seed}", lambda: split_table(spark, data_dir, seed), ["split"])


def _written_once(spark: SparkSession, data_dir: str, name: str, build, partition_by=None) -> DataFrame:
    """The table ``name`` of the payments file as it is now; built and written if it isn't there yet."""
    path = work_dir(spark, "stages", data_key(data_dir), fingerprint(spark, table_path(data_dir, "payments")), name)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        write_stage(build(), path, partition_by=partition_by)
    return spark.read.parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    total, newest = 0, 0
    for st in fs.listStatus(p):
        total += st.getLen()
        newest = max(newest, st.getModificationTime())
    return f"{total}-{newest}"


def train_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return split_table(spark, data_dir, seed).where(F.col("split") == "train")


def column_role_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = read_payments(spark, data_dir).columns
    return C.column_role_report(spark, cols)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table, written once, with its missing values and what cleaning removed as reports."""
    table = _written_once(spark, data_dir, "cleaned", lambda: cleaned(spark, data_dir))
    write_reports(reports_dir(spark, data_dir), {
        "missing_values": C.missing_report(table), "cleaning_summary": cleaning_summary(spark, data_dir)})
    return table


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_report(cleaned(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_payments(spark, data_dir)
    check_schema(raw)
    return C.cleaning_summary(raw)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered table, written once, with feature checks and class balance as reports."""
    table = _written_once(spark, data_dir, "engineered", lambda: engineered(spark, data_dir))
    size = table.agg(F.count("*").alias("rows"), F.lit(len(table.columns)).alias("columns"))
    write_reports(reports_dir(spark, data_dir), {
        "feature_checks": E.validate_features(table), "engineered_size": size, "engineered_class_balance": class_balance(table)})
    return table


def feature_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.validate_features(engineered(spark, data_dir))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which split each payment is in; written once and checked, with class counts as a report. Overlap fails the job."""
    split = split_stage(spark, data_dir).select("row_id", TARGET, "split")
    write_reports(reports_dir(spark, data_dir), {
        "split_distribution": X.split_distribution(split), "split_integrity": X.split_integrity(engineered(spark, data_dir), split)})
    return split


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.split_distribution(split_stage(spark, data_dir).select("row_id", TARGET, "split"))


def split_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    eng = engineered(spark, data_dir)
    return X.split_integrity(eng, X.stratified_split(eng, TARGET, SEED))


def tuning_sample_frame(spark: SparkSession, data_dir: str, n: int = 250_000, train: DataFrame = None) -> DataFrame:
    rows = train if train is not None else train_rows(spark, data_dir)
    return X.sample_keep_positives(rows, n, SEED, TARGET, purpose="tuning")


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training positive plus seeded negatives, to 250,000 rows."""
    return tuning_sample_frame(spark, data_dir).select("row_id", TARGET)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified folds of the tuning sample."""
    return X.stratified_folds(tuning_sample(spark, data_dir), 3, SEED).select("row_id", TARGET, "fold")


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.median_table(engineered(spark, data_dir), NUMERIC_FEATURES)


def training_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    eng = engineered(spark, data_dir)
    return T.scaling_table(eng, T.fit_medians(eng), NUMERIC_FEATURES)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.code_table(engineered(spark, data_dir), CATEGORICAL)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's model input: imputed numerics then one-hot levels."""
    eng = engineered(spark, data_dir)
    enc = T.fit_encoding(eng)
    return eng.select("row_id", TARGET, enc.vector().alias("features"))


def encoded_feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot index, encoded name and source feature of the model input."""
    return T.lineage_table(spark, T.fit_encoding(engineered(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.class_weight_table(train_rows(spark, data_dir))


def imbalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.imbalance_plan(train_rows(spark, data_dir))


def majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant majority-class score evaluated on validation and test."""
    split = split_table(spark, data_dir).select("row_id", TARGET, "split")
    counts = X.class_counts(split.where(F.col("split") == "train"))
    constant = 1.0 if counts.get(1, 0) > counts.get(0, 0) else 0.0
    held = split.where(F.col("split").isin("validation", "test")).select(
        "split", F.col(TARGET).alias("y"), F.lit(constant).alias("risk_score")
    )
    ev = M.evaluate(held, ["split"], 0.5)
    return ev.select("split", "accuracy", "precision", "recall", "f1_score", "pr_auc", "roc_auc", "positives", "alerts")
