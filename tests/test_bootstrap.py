"""Limits of the leader's margin against a plain bootstrap with replacement."""

from __future__ import annotations

import numpy as np

from payrisk.operators.bootstrap import lead_uncertainty, times_drawn
from payrisk.operators.metrics import average_precision
from tests.compare import assert_same_rows

SCORED = "model_name string, row_id long, risk_score double, y int"


def precision(score, y, times):
    """Average precision with every row taken ``times`` often; None without positives."""
    total, above_pos, above = 0.0, 0, 0
    for v in np.unique(score)[::-1]:
        pos = int(times[(score == v) & (y == 1)].sum())
        above_pos, above = above_pos + pos, above + int(times[score == v].sum())
        total += pos * above_pos / above if pos else 0.0
    return total / above_pos if above_pos else None


def invented(n=240, seed=5):
    """Made-up scores with many ties; model c equals b, and all of model d's rows are negatives."""
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.15).astype(int)
    score = {"a": np.round(0.5 * y + rng.random(n), 1), "b": np.round(0.3 * y + rng.random(n), 1)}
    score["c"] = score["b"]
    return y, score


def test_limits_hold_the_middle_of_plain_resamples(spark):
    y, score = invented()
    rows = [(m, i, float(s), int(y[i])) for m, v in score.items() for i, s in enumerate(v)]
    rows += [("d", i, 0.5, 0) for i in range(len(y)) if y[i] == 0]
    df = spark.createDataFrame(rows, SCORED)
    got = {r.model_name: r for r in lead_uncertainty(df).collect()}
    assert sorted(got) == ["a", "b", "c"]
    want = {r.model_name: r.average_precision for r in average_precision(df, ["model_name"]).collect()}
    assert all(abs(got[m].pr_auc - want[m]) < 1e-12 for m in got)
    assert (got["a"].gap, got["a"].low, got["a"].high, got["a"].clear_lead) == (0, 0, 0, False)
    assert got["b"][1:] == got["c"][1:] and abs(got["b"].gap - (want["a"] - want["b"])) < 1e-12
    rng = np.random.default_rng(9)
    gaps = []
    for _ in range(6000):
        times = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y))
        a, b = (precision(score[m], y, times) for m in "ab")
        gaps.append(a - b)
    assert 0.01 < np.mean(np.array(gaps) < got["b"].low) < 0.04
    assert 0.01 < np.mean(np.array(gaps) > got["b"].high) < 0.04


def test_partitions_change_nothing_and_empty_tables_pass(spark):
    y, score = invented(5000)
    df = spark.createDataFrame([(m, i, float(s), int(y[i])) for m in "ab" for i, s in enumerate(score[m])], SCORED)
    one, many = (lead_uncertainty(df.repartition(n), resamples=50).collect() for n in (1, 7))
    assert_same_rows(one, many, ["model_name"])
    assert lead_uncertainty(df.limit(0), resamples=50).count() == 0


def test_draws_are_poisson_and_unrelated():
    drawn = times_drawn(np.arange(4000), 400, 1)[:, 1:].astype(float)
    assert abs(drawn.mean() - 1) < 0.005 and abs(drawn.var() - 1) < 0.01
    assert abs(np.corrcoef(drawn[:-1].ravel(), drawn[1:].ravel())[0, 1]) < 0.005
    assert abs(np.corrcoef(drawn[:, :-1].ravel(), drawn[:, 1:].ravel())[0, 1]) < 0.005
