"""Paired bootstrap of average precision: does the leading model lead by more than chance?

A resample takes every payment a Poisson(1) number of times, which is how often a draw
with replacement takes it once a set has more than a few dozen rows. The number is a
function of the seed, the payment and the resample alone, so all models see the same
resamples, nothing is shuffled to share them, and results ignore partitioning.

Rows arrive sorted by model and falling score. Precision is read only where a score has
positives, so runs of negatives between such scores collapse into one row of sums per
slice before anything is totalled over score ranges.
"""

from __future__ import annotations

import math
import sys
import uuid
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.ordering import running_totals_desc
from payrisk.session import ship_by_value, work_dir
from payrisk.sources.files import write_stage

#: With 2,000 resamples a 2.5 % limit has a standard error of 0.35 points.
RESAMPLES = 2000
SLICE = 2048
SUMS = "model_name string, risk_score double, pos array<int>, neg array<int>"


def _poisson_table() -> np.ndarray:
    """The Poisson(1) value of each 16-bit number."""
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(below, (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: spreads consecutive numbers over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_drawn(row_ids: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each payment is taken: column 0 is the table itself (once), then one per resample."""
    step = np.uint64(0x9E3779B97F4A7C15)
    start = _mix(row_ids.astype(np.int64).view(np.uint64) * step + np.uint64(seed))
    fours = np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) * step
    bits = _mix(start[:, None] + fours[None, :]).view(np.uint16)[:, :resamples]
    return np.hstack([np.ones((len(row_ids), 1), np.uint8), _poisson_table()[bits]])


def _sums_of(resamples: int, seed: int):
    """Per slice of sorted rows: sums of draws up to each score that has positives."""

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for model, rows in pdf.groupby("model_name", sort=False):
                for i in range(0, len(rows), SLICE):
                    yield collapse(model, rows.iloc[i:i + SLICE])

    def collapse(model: str, rows: pd.DataFrame) -> pd.DataFrame:
        score, y = rows["risk_score"].to_numpy(), rows["y"].to_numpy() == 1
        tie = np.concatenate([[0], np.cumsum(score[1:] != score[:-1])])
        # The first score may have positives in the slice before, so it stays alone.
        closes = np.bincount(tie, y) > 0
        closes[0] = True
        part = np.concatenate([[0], np.cumsum(closes)[:-1]])[tie]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        drawn = times_drawn(rows["row_id"].to_numpy(), resamples, seed)
        every = np.add.reduceat(drawn, starts, axis=0, dtype=np.int32)
        pos = np.add.reduceat(drawn * y[:, None], starts, axis=0, dtype=np.int32)
        return pd.DataFrame({
            "model_name": model, "risk_score": score[np.append(starts[1:], len(score)) - 1],
            "pos": list(pos), "neg": list(every - pos),
        })

    return slices


def resampled_precision(scored: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Average precision per model and draw: draw 0 is the table itself; null without positives.

    ``scored`` has model_name, row_id, risk_score and y (0 or 1), one row per model and payment.
    """
    ship_by_value(sys.modules[__name__])
    order = [F.col("model_name"), F.col("risk_score").desc(), F.col("row_id")]
    rows = scored.select("model_name", "row_id", "risk_score", "y").repartitionByRange(*order).sortWithinPartitions(*order)
    sums = rows.mapInPandas(_sums_of(resamples, seed), SUMS)
    keys = ["model_name", "draw"]
    counts = (
        sums.select("model_name", "risk_score", F.posexplode(F.arrays_zip("pos", "neg")).alias("draw", "n"))
        .groupBy(*keys, "risk_score").agg(F.sum("n.pos").alias("pos"), F.sum("n.neg").alias("neg"))
    )
    cum = running_totals_desc(counts, keys, "risk_score", ["pos", "neg"])
    gained = F.when(F.col("pos") > 0, F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return cum.groupBy(*keys).agg(F.try_divide(F.sum(gained), F.sum("pos")).alias("pr_auc"))


def lead_uncertainty(scored: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """How far each model trails the leader, with limits around the middle 95 % of resampled gaps.

    The leader has the highest average precision, then the lowest name. Models without any
    positive have no row; resamples in which either model has none are left out.
    """
    spark = scored.sparkSession
    # One row per model and resample: small, and read three times.
    path = work_dir(spark, "stages", "resampled-precision", uuid.uuid4().hex)
    write_stage(resampled_precision(scored, resamples, seed).where("pr_auc is not null"), path)
    ap = spark.read.parquet(path)
    leader = ap.where("draw = 0").orderBy(F.col("pr_auc").desc(), "model_name").limit(1).select(F.col("model_name").alias("leader"))
    of_leader = ap.join(leader, F.col("model_name") == F.col("leader")).select("draw", F.col("pr_auc").alias("lead"))
    gap = F.col("lead") - F.col("pr_auc")
    gaps = ap.join(of_leader, "draw").select(
        "model_name",
        F.when(F.col("draw") == 0, F.struct("pr_auc", gap.alias("gap"))).alias("actual"),
        F.when(F.col("draw") > 0, gap).alias("resampled"),
    )
    limit = "percentile_disc({}) within group (order by resampled)"
    out = gaps.groupBy("model_name").agg(
        F.max("actual").alias("a"), F.expr(limit.format(0.025)).alias("low"), F.expr(limit.format(0.975)).alias("high"))
    return out.where("a is not null").select(
        "model_name", "a.pr_auc", "a.gap", "low", "high", F.coalesce(F.col("low") > 1e-9, F.lit(False)).alias("clear_lead"))
