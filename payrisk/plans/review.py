"""Reviewer queries over the decision model's scored test payments.

The threshold is a parameter, so moving it needs no re-scoring. Top-k lists
use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k and a
small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if
from payrisk.operators import metrics as M
from payrisk.operators.scoring import risk_band
from payrisk.plans.common import current_decision, scored
from payrisk.plans.testing import PAYMENT_FIELDS, test_scored

BANDS = ("Low", "Medium", "High")
CASE_ATTRIBUTES = (
    "type", "amount", "category", "oldbalanceOrg", "newbalanceOrig",
    "hour", "day_of_week", "day_of_month", "month",
)


def _banded(spark, data_dir, extra=PAYMENT_FIELDS):
    d = current_decision(spark, data_dir)
    s = test_scored(spark, data_dir, d, extra)
    return d, s.withColumn("risk_band", risk_band(F.col("risk_score"), d.selected_threshold))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High per scored test payment (High means an alert)."""
    _, s = _banded(spark, data_dir, extra=())
    return s.select("row_id", "risk_score", "risk_band")


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per band, all three present, with alerts per 10,000."""
    _, s = _banded(spark, data_dir, extra=())
    b = F.col("risk_band")
    agg = s.agg(
        count_if(b == "Low").alias("Low"), count_if(b == "Medium").alias("Medium"),
        count_if(b == "High").alias("High"), F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(*[F.struct(F.lit(x).alias("risk_band"), F.col(x).alias("count")) for x in BANDS])
    out = agg.select("n", "High", F.inline(rows))
    n = F.col("n")
    return out.select(
        "risk_band", "count",
        F.when(n > 0, 100.0 * F.col("count") / n).otherwise(0.0).alias("percent"),
        n.alias("rows_scored"),
        F.col("High").alias("alerts"),
        F.when(n > 0, 10000.0 * F.col("High") / n).otherwise(0.0).alias("alerts_per_10k"),
    )


def alert_queue(spark: SparkSession, data_dir: str, k: int = 300, bands=("High",)) -> DataFrame:
    """The ``k`` highest-scoring test payments in ``bands``, for reviewers."""
    _, s = _banded(spark, data_dir)
    top = s.where(F.col("risk_band").isin(*bands)).orderBy(F.col("risk_score").desc(), "row_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("risk_score").desc(), "row_id")).cast("int")
    return top.select(
        rank.alias("queue_rank"), "row_id", "risk_score", "risk_band", "outcome",
        "type", "category", "amount", "oldbalanceOrg", "newbalanceOrig", "hour",
    )


def workload_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caught, false alarms and missed at thresholds 0.05, 0.10, ..., 0.95."""
    d = current_decision(spark, data_dir)
    s = scored(spark, data_dir, model=d.selected_model, eval_set="test")
    grid = [k * 5 / 100 for k in range(1, 20)]
    sw = M.confusion_sweep(s, [], grid)
    return sw.select(
        "threshold",
        F.col("true_positives").alias("caught"),
        F.col("false_positives").alias("false_alarms"),
        F.col("false_negatives").alias("missed"),
    )


def review_pool_frame(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` High rows, or the top ``k`` of all rows when none is High.

    High rows are exactly those scoring at or above the threshold, so the top
    ``k`` of all rows starts with every High row that makes the cut; keeping
    only High rows, unless there are none, gives the pool from one top-k.
    """
    _, s = _banded(spark, data_dir, extra=())
    top = s.orderBy(F.col("risk_score").desc(), "row_id").limit(k)
    order = Window.orderBy(F.col("risk_score").desc(), "row_id")
    anyhigh = F.max(F.when(F.col("risk_band") == "High", 1).otherwise(0)).over(Window.partitionBy())
    t = top.withColumn("_any", anyhigh).where((F.col("_any") == 0) | (F.col("risk_band") == "High"))
    return t.select(F.row_number().over(order).cast("int").alias("pool_rank"), "row_id", "risk_score", "risk_band", "outcome")


def review_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_pool_frame(spark, data_dir).select("pool_rank", "row_id", "risk_score", "risk_band")


def case_detail(spark: SparkSession, data_dir: str, cases: int = 5) -> DataFrame:
    """The top pool cases in long form: one row per attribute, values as text."""
    d = current_decision(spark, data_dir)
    pool = review_pool_frame(spark, data_dir).where(F.col("pool_rank") <= cases)
    from payrisk.sources.tables import read_payments

    pay = read_payments(spark, data_dir, ["row_id", *CASE_ATTRIBUTES])
    joined = pool.join(pay, "row_id")
    attrs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in CASE_ATTRIBUTES])
    return joined.select(
        "row_id", F.inline(attrs), "risk_score", "risk_band",
        (F.col("risk_score") >= F.lit(d.selected_threshold)).alias("above_threshold"), "outcome",
    )


def segment_profile_category(spark: SparkSession, data_dir: str, top: int = 12) -> DataFrame:
    """The categories with most labelled positives among all scored test rows."""
    d = current_decision(spark, data_dir)
    s = test_scored(spark, data_dir, d, extra=["category"]).where(F.col("category").isNotNull())
    g = s.groupBy("category").agg(F.count(F.lit(1)).alias("total"), count_if(F.col("y") == 1).alias("positive"))
    g = g.orderBy(F.col("positive").desc(), "category").limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("positive").desc(), "category")).cast("int")
    return g.select(rank.alias("segment_rank"), "category", "total", "positive")


def segment_profile_type(spark: SparkSession, data_dir: str) -> DataFrame:
    d = current_decision(spark, data_dir)
    s = test_scored(spark, data_dir, d, extra=["type"]).where(F.col("type").isNotNull())
    g = s.groupBy("type").agg(F.count(F.lit(1)).alias("total"), count_if(F.col("y") == 1).alias("positive"))
    return g.withColumn("positive_rate", 100.0 * F.col("positive") / F.col("total"))


def monthly_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, confirmed cases and misses per payment month (reviewer staffing)."""
    d = current_decision(spark, data_dir)
    s = test_scored(spark, data_dir, d, extra=["month"])
    g = s.groupBy("month").agg(
        F.count(F.lit(1)).alias("scored"),
        count_if(F.col("predicted_label") == 1).alias("alerts"),
        count_if(F.col("outcome") == "True positive").alias("confirmed"),
        count_if(F.col("outcome") == "False negative").alias("missed"),
    )
    return g.withColumn("alert_rate_percent", 100.0 * F.col("alerts") / F.col("scored"))
