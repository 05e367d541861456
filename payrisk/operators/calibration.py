"""Isotonic regression of labels on scores: the never-falling curve with the least squared error.

Scores are cut into ranges; each task pools neighbouring scores of its range whose positive rates
fall. The pools that are left are few (a rising row of fractions out of n rows has some n^(2/3)
steps at most), so the last pooling over all ranges is light work for the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import ship_by_value

POOLS = "low double, high double, rows long, positives long"


def pooled(pools: list[tuple]) -> list[tuple]:
    """(low, high, rows, positives) in rising order of scores, neighbours pooled until their rates rise."""
    out = []
    for low, high, rows, positives in pools:
        while out and out[-1][3] * rows >= positives * out[-1][2]:
            before = out.pop()
            low, rows, positives = before[0], rows + before[2], positives + before[3]
        out.append((low, high, rows, positives))
    return out


def _pool_range(batches):
    """The pools of one range of sorted scores."""
    pools = []
    for rows in batches:
        pools = pooled(pools + [(s, s, int(n), int(p)) for s, n, p in zip(rows["s"], rows["n"], rows["p"])])
    yield pd.DataFrame(pools, columns=["low", "high", "rows", "positives"])


def fit_curve(scored: DataFrame, score: str = "risk_score") -> list[tuple[float, float]]:
    """Corner points (score, calibrated probability) of the curve for ``scored`` (score, y); straight lines between them."""
    ship_by_value(sys.modules[__name__])
    counts = scored.groupBy(F.col(score).alias("s")).agg(F.count("*").alias("n"), F.sum("y").cast("long").alias("p"))
    ranges = counts.repartitionByRange("s").sortWithinPartitions("s").mapInPandas(_pool_range, POOLS)
    curve = []
    for low, high, rows, positives in pooled(sorted(map(tuple, ranges.collect()))):
        curve += [(low, positives / rows)] + [(high, positives / rows)] * (high > low)
    return curve


def calibrate(scored: DataFrame, curve: list[tuple[float, float]], score: str = "risk_score") -> DataFrame:
    """Adds ``calibrated``, null if the curve has no points. Beyond its ends the curve is flat."""
    if not curve:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    ship_by_value(sys.modules[__name__])
    at, value = (np.array(c) for c in zip(*curve))

    def run(batches):
        for rows in batches:
            yield rows.assign(calibrated=np.interp(rows[score], at, value))

    return scored.mapInPandas(run, f"{scored._jdf.schema().toDDL()}, calibrated double")
