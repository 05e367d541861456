"""Model layer: TreeSHAP against brute force, SMOTENC laws, bundle round trip."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from payrisk.operators import smote
from payrisk.operators.smote import smote_nc


def _toy(spark, n=300, seed=1):
    rng = np.random.RandomState(seed)
    x = rng.rand(n, 3)
    y = ((x[:, 0] + 0.5 * x[:, 1] > 0.9) ^ (rng.rand(n) < 0.1)).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, label int")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def _brute_force(nodes, x, scale, leaf_value):
    """Shapley values of v(S): follow x on splits in S, average by cover elsewhere."""
    def v(node_id, s):
        n = nodes[node_id]
        if n["left"] < 0:
            return leaf_value(n) * scale
        if n["feature"] in s:
            return v(n["left"] if x[n["feature"]] <= n["threshold"] else n["right"], s)
        l, r = nodes[n["left"]], nodes[n["right"]]
        return (l["cover"] * v(n["left"], s) + r["cover"] * v(n["right"], s)) / n["cover"]
    p = len(x)
    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += w * (v(0, set(sub) | {i}) - v(0, set(sub)))
    return phi, v(0, set())


def test_smote_rows_lie_on_neighbour_segments(spark):
    rng = np.random.RandomState(5)
    pos = [(i, float(a), float(b), ["A", "B"][i % 2], "K", 1) for i, (a, b) in enumerate(rng.rand(12, 2))]
    neg = [(100 + i, float(a), float(b), "A", "K", 0) for i, (a, b) in enumerate(rng.rand(300, 2))]
    df = spark.createDataFrame(pos + neg, "row_id long, n_0 double, n_1 double, type string, category string, isMoneyLaundering int")
    out = smote_nc(df, ["n_0", "n_1"], ["type", "category"], ratio=0.1, k=5, seed=42).collect()
    assert len(out) == 30 - 12
    x = np.array([[p[1], p[2]] for p in pos])
    cats = np.array([p[3] for p in pos])
    stds = x.std(axis=0)
    m2 = float(np.median(stds)) ** 2
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1) + m2 * (cats[:, None] != cats[None, :])
    np.fill_diagonal(d, np.inf)
    nn = np.argsort(d, axis=1, kind="stable")[:, :5]
    for r in out:
        p = np.array([r["n_0"], r["n_1"]])
        ok = False
        for i in range(len(pos)):
            for j in nn[i]:
                seg = x[j] - x[i]
                u = np.dot(p - x[i], seg) / np.dot(seg, seg) if np.dot(seg, seg) > 0 else 0.0
                if 0 <= u < 1 and np.allclose(x[i] + u * seg, p, atol=1e-9):
                    votes = cats[nn[i]]
                    vals, counts = np.unique(votes, return_counts=True)
                    top = sorted(zip(-counts, vals))[0][1]
                    ok = ok or r["type"] == top
        assert ok


def test_smote_needs_more_minority_rows_than_k(spark):
    rows = [(i, 0.1 * i, "A", "K", 1 if i < 3 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, n_0 double, type string, category string, isMoneyLaundering int")
    with pytest.raises(ValueError):
        smote_nc(df, ["n_0"], ["type", "category"], ratio=0.05, k=5)


def clusters():
    """Invented rows: twelve clusters far apart, a few rows between them, and many equal rows."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=(480, 3)) + 50 * np.repeat(rng.normal(size=(12, 3)), 40, axis=0), 20 * rng.normal(size=(20, 3)), np.ones((100, 3))])
    return x, rng.integers(0, 3, (len(x), 2))


@pytest.mark.parametrize("rows_per_block", [40, 2000])
def test_neighbours_are_exact(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(smote, "BLOCK_ROWS", rows_per_block)
    x, level = clusters()
    rows = [(i, v.tolist(), f"a{a}", None if b == 0 else f"b{b}") for i, (v, (a, b)) in enumerate(zip(x, level))]
    df = spark.createDataFrame(rows, "row_id long, x array<double>, type string, category string").repartition(4)
    got = {}
    for r in smote.nearest_neighbours(df, "row_id", "x", ["type", "category"], 5, 0.25, 3).collect():
        got.setdefault(r.qid, {})[r.nn] = r.dist
    d = ((x[:, None] - x) ** 2).sum(-1) + 0.25 * (level[:, None] != level).sum(-1)
    np.fill_diagonal(d, np.inf)
    assert np.array([[got[i][k] for k in range(1, 6)] for i in range(len(x))]) == pytest.approx(np.sort(d, axis=1)[:, :5], abs=1e-7)


def test_blocks_out_of_reach_are_skipped():
    x, _ = clusters()
    centres = x[:480:40]
    d = np.sqrt(((x[:, None] - centres) ** 2).sum(-1))
    ball, radius = d.argmin(axis=1), np.array([d[d.argmin(axis=1) == b, b].max() for b in range(12)])
    apart = np.sqrt(((x[:, None] - x) ** 2).sum(-1))
    reach = np.sort(apart, axis=1)[:, 5]
    visits = smote.reached(x, reach, centres, radius)
    for b in range(12):
        assert (apart[:, ball == b].min(axis=1) > reach)[~visits[:, b]].all()
    assert visits.mean() < 0.35


def test_fits_use_every_core_once_rows_suffice(spark):
    from payrisk.operators.models import sized_for_fit

    rows, cores = spark.range(100).coalesce(1), spark.sparkContext.defaultParallelism
    assert sized_for_fit(rows, 1000).rdd.getNumPartitions() == 1
    assert sized_for_fit(rows, 50_000 * cores).rdd.getNumPartitions() == cores
    assert sized_for_fit(rows, 1_100_000 * cores).rdd.getNumPartitions() == 3 * cores
