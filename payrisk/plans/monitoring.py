"""Monitoring jobs: score stability between held-out sets and account concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if
from payrisk.operators import metrics as M
from payrisk.plans.common import scored
from payrisk.sources.tables import read_payments

PSI_BINS = 10
PSI_FLOOR = 1e-4


def score_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each model's test scores against its validation scores.

    Scores fall in ten equal bins over [0, 1] (1.0 in the last); each set's
    bin share is floored at 1e-4 so empty bins stay finite. PSI is
    sum((test - validation) * ln(test / validation)); above 0.25 is usually
    read as a material shift.
    """
    s = scored(spark, data_dir)
    b = F.least(F.floor(F.col("risk_score") * PSI_BINS), F.lit(PSI_BINS - 1)).cast("int")
    counts = s.groupBy("model_name", b.alias("bin")).agg(
        count_if(F.col("eval_set") == "validation").alias("v"), count_if(F.col("eval_set") == "test").alias("t")
    )
    totals = counts.groupBy("model_name").agg(F.sum("v").alias("nv"), F.sum("t").alias("nt"))
    grid = totals.select("model_name", "nv", "nt", F.explode(F.sequence(F.lit(0), F.lit(PSI_BINS - 1))).alias("bin"))
    j = grid.join(counts, ["model_name", "bin"], "left").fillna(0, ["v", "t"])
    pv = F.greatest(F.col("v") / F.col("nv"), F.lit(PSI_FLOOR))
    pt = F.greatest(F.col("t") / F.col("nt"), F.lit(PSI_FLOOR))
    j = j.where((F.col("nv") > 0) & (F.col("nt") > 0)).withColumn("_term", (pt - pv) * F.log(pt / pv)).withColumn(
        "_shift", F.abs(F.col("t") / F.col("nt") - F.col("v") / F.col("nv"))
    )
    return j.groupBy("model_name").agg(
        F.first("nv").cast("bigint").alias("validation_rows"), F.first("nt").cast("bigint").alias("test_rows"),
        F.sum("_term").alias("psi"), F.max("_shift").alias("max_bin_share_shift"),
    ).withColumn("material_shift", F.col("psi") > 0.25)


def account_concentration(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The busiest originating and destination accounts: share of payments and their positives.

    Grouping by account combines map-side, so an account holding a large share of all
    payments collapses before the shuffle. Each role's ``top`` accounts come from a
    top-k per partition, and only these are ranked.
    """
    pay = read_payments(spark, data_dir, ["nameOrig", "nameDest", "isMoneyLaundering"])
    rank = F.row_number().over(Window.partitionBy("role").orderBy(F.col("payments").desc(), "account")).cast("int")

    def busiest(role: str, account: str) -> DataFrame:
        g = pay.where(F.col(account).isNotNull()).groupBy(F.lit(role).alias("role"), F.col(account).alias("account")).agg(
            F.count(F.lit(1)).alias("payments"), count_if(F.col("isMoneyLaundering") == 1).alias("positives"))
        return g.orderBy(F.col("payments").desc(), "account").limit(top)

    totals = pay.agg(F.count("nameOrig").alias("o"), F.count("nameDest").alias("d")).select(F.inline(F.array(
        F.struct(F.lit("originator").alias("role"), F.col("o").alias("total")),
        F.struct(F.lit("destination").alias("role"), F.col("d").alias("total")))))
    found = busiest("originator", "nameOrig").unionByName(busiest("destination", "nameDest"))
    return found.join(totals, "role").select(
        "role", rank.alias("account_rank"), "account", "payments",
        (100.0 * F.col("payments") / F.col("total")).alias("share_percent"), "positives",
    )


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 14, year: int = 2026) -> DataFrame:
    """Payments dated more than ``days`` before the latest payment that arrived earlier.

    Arrival order is ``row_id`` order; the payment date is built from month and
    day of month in ``year`` (the table has no year column). The running
    maximum of earlier dates is computed over ``row_id`` ranges, so no window
    spans the table. Late rows need re-scoring and can distort time-based
    monitoring.
    """
    from payrisk.functions.ordering import running_max_before

    pay = read_payments(spark, data_dir, ["row_id", "month", "day_of_month"])
    d = pay.where(F.col("month").isNotNull() & F.col("day_of_month").isNotNull()).select(
        "row_id", F.to_date(F.try_make_timestamp_ntz(
            F.lit(year), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0))).alias("payment_date")
    ).where("payment_date is not null")
    m = running_max_before(d, "row_id", "payment_date", "latest_earlier_date")
    gap = F.datediff("latest_earlier_date", "payment_date")
    return m.where(gap > days).select("row_id", "payment_date", "latest_earlier_date", gap.alias("days_before"))


def threshold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best grid threshold per model, held-out set and payment month.

    One frozen threshold is trusted for every month; when the best threshold
    moves much between months, or F1 drops in some, the threshold should be
    revisited before it is used on new data. Rows without a month are left
    out. The sweep is the same bucketed aggregate as the set-level sweep, with
    the month as one more group key, so no group's rows meet in one task.
    """
    keys = ["model_name", "eval_set", "month"]
    s = scored(spark, data_dir, extra=["month"]).where(F.col("month").isNotNull())
    best = M.best_threshold(M.threshold_sweep(s, keys), keys)
    return best.select(
        *keys, F.col("rows").cast("bigint").alias("rows"),
        (F.col("true_positives") + F.col("false_negatives")).cast("bigint").alias("positives"),
        "threshold", "precision", "recall", "f1_score", "alerts",
    )


CALIBRATION_BINS = 10


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed positive rate per model, held-out set and score bin.

    Ten equal bins over [0, 1] (1.0 in the last); empty bins are absent. Where
    the mean score and the observed rate part, scores should not be read as
    probabilities (resampled and weighted fits shift them upward).
    """
    s = scored(spark, data_dir)
    b = F.least(F.floor(F.col("risk_score") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int")
    g = s.groupBy("model_name", "eval_set", b.alias("score_bin")).agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("y") == 1).alias("positives"),
        F.avg("risk_score").alias("mean_score"),
    )
    return g.select(
        "model_name", "eval_set", "score_bin", "rows", "positives", "mean_score",
        (F.col("positives") / F.col("rows")).alias("observed_rate"),
    )
