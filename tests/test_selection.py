"""Exact percentiles, and curve metrics over many distinct scores, against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.functions import selection
from payrisk.functions.selection import percentiles
from payrisk.operators import metrics as M

AT = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("few", [10_000, 30])
def test_equals_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW", few)
    rng = np.random.default_rng(4)
    n = 5001
    columns = {"wide": rng.normal(size=n) * 10.0 ** rng.integers(-9, 9, n), "tied": rng.integers(0, 4, n) * 1.0,
               "mostly one": np.where(rng.random(n) < 0.9, 7.0, rng.normal(size=n)), "constant": np.full(n, 2.5)}
    keys = rng.integers(0, 2, n)
    rows = [(int(k), *[None if i % 7 == 0 else float(v) for v in vs]) for i, (k, *vs) in enumerate(zip(keys, *columns.values()))]
    df = spark.createDataFrame(rows, "k int, a double, b double, c double, d double").repartition(5)
    got = percentiles(df, dict(zip(columns, map(F.col, "abcd"))), AT, F.col("k"))
    some = np.arange(n) % 7 > 0
    assert len(got) == 8
    for (name, key), found in got.items():
        assert found == pytest.approx(np.quantile(columns[name][some & (keys == key)], AT), rel=1e-12), (name, key)


def test_few_and_no_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (None, None)], "a double, b double")
    assert percentiles(df, {"a": F.col("a"), "b": F.col("b")}, [0.5]) == {("a", None): [1.5]}
    assert percentiles(df.limit(0), {"a": F.col("a")}, [0.5]) == {}


def test_roc_curve_keeps_the_highest_score(spark):
    # Invented scores: the two highest are single positives, so the first is no turn.
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.5, 0), (0.4, 0), (0.3, 0)], "risk_score double, y int")
    got = sorted(((r.threshold or 1.0, r.fpr, r.tpr) for r in M.roc_curve(df, []).collect()), reverse=True)
    assert got == [(1.0, 0.0, 0.0), (0.9, 0.0, 0.5), (0.8, 0.0, 1.0), (0.3, 1.0, 1.0)]
