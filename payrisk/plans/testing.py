"""Held-out test evaluation of the decision in force.

The frozen decision (model and threshold) is read once as parameters; the test
scores of that model are filtered at the Parquet scan and labelled with their
outcome at the frozen threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, literal_table, ratio_or_zero, rows_of
from payrisk.operators import metrics as M
from payrisk.operators.scoring import label_outcomes
from payrisk.plans.common import Decision, current_decision, scored
from payrisk.session import data_key, reports_dir, work_dir
from payrisk.sources.files import write_reports, write_stage

PAYMENT_FIELDS = ["type", "category", "amount", "oldbalanceOrg", "newbalanceOrig", "hour"]


def test_scored(spark: SparkSession, data_dir: str, decision: Decision, extra=PAYMENT_FIELDS) -> DataFrame:
    """Test rows of the decision model with predicted label and outcome at its threshold."""
    s = scored(spark, data_dir, extra=extra, model=decision.selected_model, eval_set="test")
    return label_outcomes(s, decision.selected_threshold)


def final_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored test table: label, score, predicted label, outcome and payment fields.

    It is also written as a table, and every other figure of the test as a report.
    """
    d = current_decision(spark, data_dir)
    rows = test_scored(spark, data_dir, d).select(
        "row_id", F.col("y").alias("true_label"), "risk_score", "predicted_label", "outcome", *PAYMENT_FIELDS
    )
    path = work_dir(spark, "tables", data_key(data_dir), f"scored_test-{uuid.uuid4().hex}")
    write_stage(rows, path)
    figures = [compare_thresholds, generalisation_gap, classification_report, confusion_matrix, reviewer_workload, outcome_counts]
    reports = {job.__name__: job(spark, data_dir) for job in figures}
    scores = spark.read.parquet(path).withColumnRenamed("true_label", "y")
    write_reports(reports_dir(spark, data_dir), reports | {"final_test_metrics": M.evaluate(scores, [], d.selected_threshold)})
    return spark.read.schema(rows.schema).parquet(path)


def _confusion(df: DataFrame, threshold) -> DataFrame:
    alert = F.col("risk_score") >= F.lit(float(threshold))
    y = F.col("y")
    return df.agg(
        count_if(alert & (y == 1)).alias("true_positives"),
        count_if(alert & (y == 0)).alias("false_positives"),
        count_if(~alert & (y == 1)).alias("false_negatives"),
        count_if(~alert & (y == 0)).alias("true_negatives"),
    )


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision model on test at the default 0.5 and at the frozen threshold."""
    d = current_decision(spark, data_dir)
    s = scored(spark, data_dir, model=d.selected_model, eval_set="test")
    grid = sorted({0.5, d.selected_threshold})
    sweep = M.with_rates(M.confusion_sweep(s, [], grid))
    labelled = (
        sweep.where(F.col("threshold") == 0.5).withColumn("source", F.lit("default"))
        .unionByName(
            sweep.where(F.col("threshold") == d.selected_threshold).withColumn("source", F.lit("optimised"))
        )
    )
    return labelled.select(
        "source", "threshold", "precision", "recall", "f1_score",
        "true_positives", "false_positives", "false_negatives", "alerts",
    )


def generalisation_gap(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Test minus validation for precision, recall, F1 and PR-AUC at the frozen threshold."""
    d = current_decision(spark, data_dir)
    s = scored(spark, data_dir, model=d.selected_model)
    ev = M.evaluate(s, ["eval_set"], d.selected_threshold)
    metrics = ["precision", "recall", "f1_score", "pr_auc"]
    long = ev.select(
        "eval_set",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("eval_set", "m.metric", "m.value")
    val = long.where(F.col("eval_set") == "validation").select("metric", F.col("value").alias("validation"))
    test = long.where(F.col("eval_set") == "test").select("metric", F.col("value").alias("test"))
    names = literal_table(spark, "metric", metrics)
    out = names.join(val, "metric", "left").join(test, "metric", "left")
    gap = F.round(F.col("test") - F.col("validation"), 6)
    return out.select(
        "metric", "validation", "test", gap.alias("gap"), (F.abs(gap) < tolerance).alias("consistent")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = current_decision(spark, data_dir)
    s = scored(spark, data_dir, model=d.selected_model, eval_set="test")
    return M.classification_report(_confusion(s, d.selected_threshold))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts, all four cells present."""
    d = current_decision(spark, data_dir)
    conf = _confusion(scored(spark, data_dir, model=d.selected_model, eval_set="test"), d.selected_threshold)
    cells = rows_of(
        ["actual", "predicted", "count"],
        [
            (F.lit(0), F.lit(0), F.col("true_negatives")),
            (F.lit(0), F.lit(1), F.col("false_positives")),
            (F.lit(1), F.lit(0), F.col("false_negatives")),
            (F.lit(1), F.lit(1), F.col("true_positives")),
        ],
    )
    return conf.select(F.inline(cells))


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the frozen threshold means for reviewers on the test set."""
    d = current_decision(spark, data_dir)
    conf = _confusion(scored(spark, data_dir, model=d.selected_model, eval_set="test"), d.selected_threshold)
    tp, fp, fn, tn = (F.col(c) for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    n = tp + fp + fn + tn
    alerts = tp + fp
    return conf.select(
        n.alias("test_transactions"),
        (tp + fn).alias("actual_laundering_cases"),
        alerts.alias("alerts_raised"),
        F.round(F.when(n > 0, 100.0 * alerts / n).otherwise(0.0), 4).alias("alert_rate_percent"),
        F.round(F.when(n > 0, 10000.0 * alerts / n).otherwise(0.0), 2).alias("alerts_per_10k_transactions"),
        tp.alias("true_positives_confirmed"),
        fp.alias("false_positives_to_review"),
        fn.alias("missed_cases_false_negatives"),
        F.round(ratio_or_zero(tp, alerts), 6).alias("precision_of_alert_queue"),
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = current_decision(spark, data_dir)
    return test_scored(spark, data_dir, d, extra=()).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def typology_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per laundering typology on test rows: cases caught and missed at the frozen threshold.

    The typology is a leaking column, so it never reaches a model; here it
    only labels test outcomes after scoring, to show which schemes slip
    through the alert queue. Rows without a typology form their own group.
    """
    d = current_decision(spark, data_dir)
    s = scored(spark, data_dir, extra=["laundering_typology"], model=d.selected_model, eval_set="test")
    alert = F.col("risk_score") >= F.lit(float(d.selected_threshold))
    y = F.col("y")
    g = s.groupBy("laundering_typology").agg(
        F.count(F.lit(1)).alias("test_rows"),
        count_if(y == 1).alias("positives"),
        count_if(alert & (y == 1)).alias("caught"),
        count_if(~alert & (y == 1)).alias("missed"),
        count_if(alert & (y == 0)).alias("false_alarms"),
    )
    return g.select(
        "laundering_typology", "test_rows", "positives", "caught", "missed", "false_alarms",
        F.round(ratio_or_zero(F.col("caught"), F.col("positives")), 6).alias("recall"),
        F.round(100.0 * (F.col("caught") + F.col("false_alarms")) / F.col("test_rows"), 4).alias("alert_rate_percent"),
    )
