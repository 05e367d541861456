"""Scored rows: the latest model score per payment, joined to its label.

A scoring run may deliver a row twice or re-score it later; only the latest
``scored_at`` per (model_name, eval_set, row_id) counts. Null or NaN scores
are dropped after that choice, and so are payments without a label.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.roles import TARGET

OUTCOMES = ("True positive", "False positive", "False negative", "True negative")


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """One row per (model_name, eval_set, row_id): the score with the latest scored_at.

    The scores are hash-partitioned by ``row_id`` once; that partitioning
    satisfies both the aggregate and the later join to payments on ``row_id``,
    so the scores cross the network a single time.
    """
    return (
        model_scores.repartition("row_id")
        .groupBy("model_name", "eval_set", "row_id")
        .agg(F.max_by("risk_score", "scored_at").alias("risk_score"))
    )


def scored_rows(model_scores: DataFrame, payments: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Latest valid scores joined to labelled payments.

    Output: model_name, eval_set, row_id, risk_score, y (int label) and the
    payment columns named in ``extra``. ``payments`` must already have NaN as NULL.
    """
    scores = latest_scores(model_scores).where(
        F.col("risk_score").isNotNull() & ~F.isnan("risk_score")
    )
    labelled = payments.select("row_id", F.col(TARGET).cast("int").alias("y"), *extra).where(
        F.col("y").isNotNull()
    )
    return scores.join(labelled, "row_id")


def predicted(score: Column, threshold) -> Column:
    """1 when the score reaches the threshold (alerts are ``s >= t``), else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(score >= t, F.lit(1)).otherwise(F.lit(0))


def outcome(y: Column, pred: Column) -> Column:
    return (
        F.when((y == 1) & (pred == 1), F.lit(OUTCOMES[0]))
        .when((y == 0) & (pred == 1), F.lit(OUTCOMES[1]))
        .when((y == 1) & (pred == 0), F.lit(OUTCOMES[2]))
        .otherwise(F.lit(OUTCOMES[3]))
    )


def label_outcomes(scored: DataFrame, threshold, score_col: str = "risk_score", label_col: str = "y") -> DataFrame:
    """Add ``predicted_label`` and ``outcome`` at ``threshold``."""
    pred = predicted(F.col(score_col), threshold)
    return scored.withColumn("predicted_label", pred).withColumn(
        "outcome", outcome(F.col(label_col), F.col("predicted_label"))
    )


def risk_band(score: Column, threshold: float, closed: str = "left") -> Column:
    """Low / Medium / High relative to ``threshold``.

    ``closed="left"``: High is ``s >= t`` and Medium ``t/2 <= s < t``, so High
    equals an alert. ``closed="right"`` gives right-closed bins: High ``s > t``,
    Medium ``t/2 < s <= t``.
    """
    t = F.lit(float(threshold))
    half = F.lit(float(threshold) / 2.0)
    if closed == "left":
        return F.when(score >= t, "High").when(score >= half, "Medium").otherwise("Low")
    if closed == "right":
        return F.when(score > t, "High").when(score > half, "Medium").otherwise("Low")
    raise ValueError("closed must be 'left' or 'right'")
