"""The boosted fit against MLlib's own, and its independence of how rows are partitioned."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from payrisk.operators.boosting import GRID, Codes, Layout, Tree, _counter, fit_boosted


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers and a nominal feature of three levels, some rows without a level; made up for the test."""
    rng = np.random.default_rng(3)
    n = 2000
    a, b, level = rng.integers(0, 40, n), rng.integers(0, 30, n), rng.integers(0, 4, n)
    y = (a + 12 * (level == 1) + rng.integers(0, 6, n) > 36).astype(int)
    values = [tuple(map(float, (a[i], b[i], level[i] == 0, level[i] == 1, level[i] == 2))) + (int(y[i]),) for i in range(n)]
    df = spark.createDataFrame(values, "a double, b double, l0 double, l1 double, l2 double, isMoneyLaundering int")
    return VectorAssembler(inputCols=df.columns[:-1], outputCol="features").transform(df).select("features", "isMoneyLaundering").cache()


def settings(**more):
    return GBTClassifier(labelCol="isMoneyLaundering", maxBins=64, maxDepth=3, seed=5, **more)


def test_same_trees_for_any_partitioning(rows):
    est = settings(maxIter=6, subsamplingRate=0.7, featureSubsetStrategy="0.6")
    one, many = (fit_boosted(rows.repartition(n), est, [3], 4.0) for n in (1, 7))
    assert one.toDebugString.split("\n")[1:] == many.toDebugString.split("\n")[1:]
    assert one.featureImportances == many.featureImportances


def test_agrees_with_mllib_without_random_draws(rows):
    est = settings(maxIter=4)
    ours, theirs = fit_boosted(rows, est, [3]), est.fit(rows)
    assert ours.treeWeights == theirs.treeWeights
    assert np.allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray(), atol=1e-3)
    both = [[r["probability"][1] for r in m.transform(rows).select("probability").collect()] for m in (ours, theirs)]
    assert np.allclose(*both, atol=1e-3)


def test_labels_all_alike_give_trees_without_splits(rows):
    model = fit_boosted(rows.where("isMoneyLaundering = 0"), settings(maxIter=2), [3])
    assert [t.numNodes for t in model.trees] == [1, 1]


def test_a_level_is_counted_by_one_task_per_core(spark, rows):
    context = spark.sparkContext
    cores = context.defaultParallelism
    context.setJobGroup("boosted-levels", "counts of levels")
    try:
        fit_boosted(rows.repartition(3 * cores), settings(maxIter=4), [3])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("boosted-levels") for s in tracker.getJobInfo(job).stageIds]
    assert sum(s is not None and s.numTasks > cores for s in stages) < 12


@pytest.mark.parametrize("weight", [3.0, 1e7])
def test_counts_of_shared_codes_equal_counts_one_by_one(weight):
    """Three features, of which two share a code; heavy positives need sums of their own."""
    rng = np.random.default_rng(5)
    n, sizes, width = 5000, [40, 7, 300], 300
    codes = [rng.integers(0, size, n) for size in sizes]
    labels, margin = rng.random(n) < 0.3, rng.normal(size=n).astype(np.float32)
    layout, tree = Layout(sizes), Tree(2)
    tree.feature[0], tree.low[0], tree.high[0] = 1, 3, width
    shared = layout.join(codes)
    assert len(shared) == 2 and all((Codes(layout, shared).of(f) == code).all() for f, code in enumerate(codes))
    found, = _counter(tree, 1, [2], layout, width, False, 1, 1.0, weight)([(shared, np.arange(n, dtype=np.uint32), labels, margin)])
    sign = np.where(labels, 1.0, -1.0)
    pull = np.rint(4 * sign / (1 + np.exp(2 * sign * margin)) * np.where(labels, weight, 1.0) * GRID)
    right = codes[1] > 3
    for f, code in enumerate(codes):
        for got, weights in zip(found[:, 0, f], (np.ones(n), labels, pull)):
            assert (got == np.bincount(code[right], weights[right], width)).all()
