"""Imbalance-aware evaluation of scored rows, for any grouping.

Every operator takes a scored table with a score column and an integer label
``y`` plus group keys (for example model_name and eval_set), so one job covers
all models and held-out sets.

Curve metrics (average precision, ROC-AUC, PR and ROC curves) are derived from
one table of positive and negative counts per distinct score. Running totals
over that table use windows over score ranges (see ``payrisk.functions.ordering``), so
no task ever holds a whole group. Threshold metrics bucket each row once by the
number of grid thresholds at or below its score, aggregate, and accumulate
over the small (group x threshold) table.
"""

from __future__ import annotations

import functools
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, ratio_or_zero, rows_of
from payrisk.functions.ordering import running_totals_desc

SCORE = "risk_score"


def grouped(fn):
    """Let an operator run without group keys: use one constant group, then drop it."""
    @functools.wraps(fn)
    def run(scored, keys, *args, **kwargs):
        keys = list(keys)
        if keys:
            return fn(scored, keys, *args, **kwargs)
        return fn(scored.withColumn("_all", F.lit(0)), ["_all"], *args, **kwargs).drop("_all")

    return run


def default_grid(steps: int = 99, denominator: int = 100) -> list:
    """Thresholds i / denominator for i = 1..steps, computed in double."""
    return [i / denominator for i in range(1, steps + 1)]


def class_totals(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        count_if(F.col("y") == 1).alias("P"),
        count_if(F.col("y") == 0).alias("N"),
    )


def score_counts(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Positives and negatives per (keys, distinct score)."""
    return scored.groupBy(*keys, score).agg(
        count_if(F.col("y") == 1).alias("pos"),
        count_if(F.col("y") == 0).alias("neg"),
    )


@grouped
def cumulative_counts(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Per distinct score: pos, neg, cumulative counts at ``s >= v`` and group totals P, N."""
    keys = list(keys)
    counts = score_counts(scored, keys, score)
    cum = running_totals_desc(counts, keys, score, ["pos", "neg"])
    # The running totals come from a written table; ``counts`` would score every row again.
    totals = cum.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("P"), F.sum("neg").cast("bigint").alias("N")
    )
    return cum.join(totals, keys)


@grouped
def curve_metrics(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Average precision and ROC-AUC per group from one table of counts per score.

    AP = sum over distinct scores v (descending) of (R(v) - R(prev)) * P(v);
    the recall step at v is pos_v / P, so AP = sum(pos_v * precision_v) / P,
    null without positives. ROC-AUC counts, for each distinct score, its
    negatives against the positives above it plus half its own positives:
    AUC = sum(neg_v * (pos_above_v + pos_v / 2)) / (P N), null when a class
    is absent.
    """
    keys = list(keys)
    cum = cumulative_counts(scored, keys, score)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    above = F.col("cum_pos") - F.col("pos")
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.try_divide(F.sum(F.col("pos") * prec), F.sum("pos")).alias("average_precision"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.withColumn("roc_auc", auc).withColumn("rows", F.col("positives") + F.col("negatives")).drop("_wins")


@grouped
def average_precision(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Non-interpolated average precision per group (see ``curve_metrics``)."""
    return curve_metrics(scored, keys, score).select(*keys, "rows", "positives", "average_precision")


@grouped
def roc_auc(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half."""
    return curve_metrics(scored, keys, score).select(*keys, "positives", "negatives", "roc_auc")


@grouped
def pr_curve(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (1, 0)."""
    keys = list(keys)
    cum = cumulative_counts(scored, keys, score)
    no_skill = F.col("P") / (F.col("P") + F.col("N")).cast("double")
    points = cum.select(
        *keys,
        F.col(score).alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P").cast("double")).alias("recall"),
        no_skill.alias("no_skill"),
    )
    ends = (
        cum.select(*keys, "P", "N").distinct()
        .select(
            *keys,
            F.lit(None).cast("double").alias("threshold"),
            F.lit(1.0).alias("precision"),
            F.lit(0.0).alias("recall"),
            no_skill.alias("no_skill"),
        )
    )
    return points.unionByName(ends)


@grouped
def roc_curve(scored: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """ROC corner points per group: the start, the highest and the lowest score's point, and every turn.

    A point is a turn when the step into it (its own counts) differs from the
    step out of it (the next lower score's counts). The next lower score is
    found with a window inside each score range and, at a range's end, from
    the first row of the next range (a small table).
    """
    keys = list(keys)
    cum = cumulative_counts(scored, keys, score)
    nxt = _next_lower(cum, keys, score, ["pos", "neg"])
    highest = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    turn = (
        highest
        | F.col("next_pos").isNull()
        | (F.col("next_pos") != F.col("pos"))
        | (F.col("next_neg") != F.col("neg"))
    )
    fpr = F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N").cast("double"))
    tpr = F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P").cast("double"))
    points = nxt.where(turn).select(*keys, F.col(score).alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    starts = cum.select(*keys, "P", "N").distinct().select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return starts.unionByName(points)


def _next_lower(df: DataFrame, keys: list, score: str, cols: list) -> DataFrame:
    """Add ``next_<c>``: the values of the next lower distinct score in the group (``_bucket``: score ranges)."""
    d = df
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(score).desc())
    d = d.withColumns({f"_lead_{c}": F.lead(c).over(w) for c in cols})
    firsts = d.groupBy(*keys, "_bucket").agg(
        *[F.max_by(c, score).alias(f"_first_{c}") for c in cols]
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    following = firsts.select(
        *keys, "_bucket", *[F.lead(f"_first_{c}").over(wb).alias(f"_follow_{c}") for c in cols]
    )
    d = d.join(following, keys + ["_bucket"])
    d = d.withColumns({f"next_{c}": F.coalesce(f"_lead_{c}", f"_follow_{c}") for c in cols})
    return d.drop("_bucket", *[f"_lead_{c}" for c in cols], *[f"_follow_{c}" for c in cols])


@grouped
def confusion_sweep(scored: DataFrame, keys: Sequence[str], thresholds: Sequence[float], score: str = SCORE) -> DataFrame:
    """Confusion counts per (keys, threshold) for every threshold, kept even with no alerts.

    Each row is bucketed once by how many thresholds are at or below its score
    (an alert at exactly the threshold counts), so the aggregate has at most
    len(thresholds) + 1 rows per group; alerts at threshold j are the rows in
    buckets >= j.
    """
    keys = list(keys)
    grid = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in grid])
    idx = F.size(F.filter(arr, lambda t: t <= F.col(score)))
    counts = scored.groupBy(*keys, idx.alias("_j")).agg(
        count_if(F.col("y") == 1).alias("pos"), count_if(F.col("y") == 0).alias("neg")
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("P"), F.sum("neg").cast("bigint").alias("N")
    )
    expanded = totals.select(*keys, "P", "N", F.posexplode(arr).alias("_pos", "threshold")).withColumn(
        "_j", F.col("_pos") + 1
    )
    w = Window.partitionBy(*keys).orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = expanded.join(counts, keys + ["_j"], "left").fillna(0, ["pos", "neg"])
    tp = F.sum("pos").over(w).cast("bigint")
    fp = F.sum("neg").over(w).cast("bigint")
    out = joined.select(*keys, "threshold", "P", "N", tp.alias("true_positives"), fp.alias("false_positives"))
    return out.select(
        *keys, "threshold", "true_positives", "false_positives",
        (F.col("P") - F.col("true_positives")).alias("false_negatives"),
        (F.col("N") - F.col("false_positives")).alias("true_negatives"),
        (F.col("true_positives") + F.col("false_positives")).alias("alerts"),
        (F.col("P") + F.col("N")).alias("rows"),
    )


def with_rates(df: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy from confusion counts (0 on zero denominators)."""
    tp, fp, fn, tn = (F.col(c) for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    return df.withColumns({
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
    })


@grouped
def threshold_sweep(scored: DataFrame, keys: Sequence[str], thresholds=None, score: str = SCORE) -> DataFrame:
    grid = default_grid() if thresholds is None else thresholds
    sweep = with_rates(confusion_sweep(scored, keys, grid, score))
    per10k = F.round(F.when(F.col("rows") > 0, 10000.0 * F.col("alerts") / F.col("rows")).otherwise(0.0), 2)
    return sweep.withColumn("alerts_per_10k", per10k)


@grouped
def best_threshold(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The F1-best row per group; ties go to the lowest threshold."""
    w = Window.partitionBy(*keys).orderBy(F.col("f1_score").desc(), F.col("threshold").asc())
    return sweep.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


@grouped
def evaluate(scored: DataFrame, keys: Sequence[str], threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """The full metric record per group at one threshold."""
    keys = list(keys)
    conf = with_rates(confusion_sweep(scored, keys, [threshold], score))
    curves = curve_metrics(scored, keys, score).select(*keys, F.col("average_precision").alias("pr_auc"), "roc_auc")
    out = conf.join(curves, keys, "left")
    return out.select(
        *keys, "threshold", "accuracy", "precision", "recall", "f1_score", "pr_auc", "roc_auc",
        "true_positives", "false_positives", "false_negatives", "true_negatives",
        (F.col("true_positives") + F.col("false_negatives")).alias("positives"),
        "alerts",
        F.round(F.when(F.col("rows") > 0, 100.0 * F.col("alerts") / F.col("rows")).otherwise(0.0), 6).alias(
            "alert_rate_percent"
        ),
    )


def competition_rank(order_col, ascending: bool = False):
    """Ranks 1, 1, 3 over a small table; nulls rank last."""
    o = F.col(order_col).asc_nulls_last() if ascending else F.col(order_col).desc_nulls_last()
    return F.rank().over(Window.orderBy(o)).cast("int")


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted means.

    ``conf`` has one row of confusion counts.
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    n = tp + fp + fn + tn
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio_or_zero(tp + tn, n)

    def wavg(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    rows = rows_of(
        ["label", "precision", "recall", "f1_score", "support"],
        [
            (F.lit("0"), p0, r0, f0, s0),
            (F.lit("1"), p1, r1, f1, s1),
            (F.lit("accuracy"), acc, acc, acc, n),
            (F.lit("macro avg"), (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
            (F.lit("weighted avg"), wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
        ],
    )
    out = conf.select(F.inline(rows))
    return out.withColumn("support", F.col("support").cast("bigint"))
