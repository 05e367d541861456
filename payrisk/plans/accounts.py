"""Jobs about accounts: laundering networks and each account's earlier behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.operators.networks import connected
from payrisk.plans.preparation import cleaned
from payrisk.roles import TARGET
from payrisk.sources.tables import read_payments


def laundering_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts joined by confirmed laundering payments, with the size of their whole network."""
    rows = read_payments(spark, data_dir).where(F.col(TARGET) == 1)
    paid = rows.dropDuplicates([c for c in rows.columns if c not in ("row_id", "step")]).select("nameOrig", "nameDest", "amount")
    named = connected(paid.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b")))
    sides = F.explode(F.array_distinct(F.array("nameOrig", "nameDest")))
    own = paid.select(sides.alias("account")).groupBy("account").agg(F.count("*").alias("account_payments"))
    accounts = named.groupBy("network_id").agg(F.count("*").alias("network_accounts"))
    sums = paid.join(named.withColumnRenamed("account", "nameOrig"), "nameOrig").groupBy("network_id").agg(
        F.count("*").alias("network_payments"), F.sum("amount").alias("network_amount"))
    return named.join(own, "account").join(accounts, "network_id").join(sums, "network_id").select(
        "account", "network_id", "account_payments", "network_accounts", "network_payments", "network_amount")


def history(rows: DataFrame, days: int = 30) -> DataFrame:
    """Each row's originating account in the ``days`` before it, and whether it knew the destination.

    ``rows`` has row_id, nameOrig, nameDest, amount and ``at``, the payment's time in whole hours.
    Payments of one hour never count for each other. Accounts are first summed by hour, so
    the busiest one is no more than its hours when its past is added up.
    """
    timed = rows.where("at is not null")
    hourly = timed.groupBy("nameOrig", "at").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    order = Window.partitionBy("nameOrig").orderBy("at")
    recent = order.rangeBetween(-24 * days, -1)
    past = hourly.select(
        "nameOrig", "at", F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("amount").over(recent), F.lit(0.0)).alias("total"), (F.col("at") - F.lag("at").over(order)).alias("since"))
    first = timed.groupBy("nameOrig", "nameDest").agg(F.min("at").alias("first"))
    return rows.join(past, ["nameOrig", "at"], "left").join(first, ["nameOrig", "nameDest"], "left").select(
        "row_id", F.col("payments").alias(f"payments_{days}d"), F.col("total").alias(f"amount_{days}d"),
        F.col("since").alias("hours_since_last"), (F.col("first") < F.col("at")).alias("known_destination"))


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How active each payment's originating account was before it; dates that don't exist give nulls."""
    names = read_payments(spark, data_dir, ["row_id", "nameOrig", "nameDest"])
    at = F.expr("timestampdiff(HOUR, timestamp_ntz'2026-01-01 00:00:00', try_make_timestamp_ntz(2026, month, day_of_month, hour, 0, 0))")
    return history(cleaned(spark, data_dir).select("row_id", "amount", at.alias("at")).join(names, "row_id"))
