"""Rules with answers written out: numbers in deliveries, overlapping splits, tied neighbours."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.operators.smote import nearest_neighbours
from payrisk.operators.splitting import split_integrity


def test_overlapping_splits_fail(spark):
    rows = [(1, 1, "train"), (2, 1, "validation"), (3, 1, "test")]
    cols = "row_id long, isMoneyLaundering int, split string"
    good, bad = spark.createDataFrame(rows, cols), spark.createDataFrame([*rows, (1, 1, "test")], cols)
    assert split_integrity(good.drop("split"), good).first().no_overlap_confirmed
    with pytest.raises(Exception, match="more than one split"):
        split_integrity(good.drop("split"), bad).collect()


def test_tied_neighbours_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i, [float(i % 3)], "a", "b") for i in range(60)], "id long, x array<double>, c0 string, c1 string")
    found = [sorted(map(tuple, nearest_neighbours(df.repartition(n, F.rand(n)), "id", "x", ["c0", "c1"], 4, 1.0, 1).select("qid", "rid").collect())) for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2]
    assert [r for q, r in found[0] if q == 0] == [3, 6, 9, 12]
