"""Known answers and edge rows for the building blocks, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from payrisk.operators import cleaning as C
from payrisk.operators import engineering as E
from payrisk.operators import metrics as M
from payrisk.operators import preprocess as T
from payrisk.operators import splitting as S
from payrisk.operators.scoring import risk_band


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "y int, risk_score double")


def test_threshold_edges(spark):
    s = _scored(spark, [0, 1], [0.1, 0.29])
    sweep = {round(r["threshold"], 2): r for r in M.threshold_sweep(s, []).collect()}
    assert sweep[0.29]["alerts"] == 1 and sweep[0.30]["alerts"] == 0
    assert M.best_threshold(M.threshold_sweep(s, []), []).first()["threshold"] == pytest.approx(0.11)
    alerts = [sweep[k]["alerts"] for k in sorted(sweep)]
    assert all(a >= b for a, b in zip(alerts, alerts[1:]))


def test_risk_bands_both_closures(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (0.6,)], "s double")
    left = [r[0] for r in df.select(risk_band(F.col("s"), 0.5)).collect()]
    right = [r[0] for r in df.select(risk_band(F.col("s"), 0.5, "right")).collect()]
    assert left == ["Low", "Medium", "High", "High"]
    assert right == ["Low", "Low", "Medium", "High"]


def test_feature_edge_rows(spark):
    rows = [(1, 100.0, 500.0, 400.0), (2, 100.0, 100.0, 0.0), (3, 100.0, 0.0, -100.0),
            (4, 100.0, -50.0, -150.0), (5, 100.0, None, 400.0), (6, None, 500.0, 400.0)]
    df = spark.createDataFrame(rows, "row_id long, amount double, oldbalanceOrg double, newbalanceOrig double")
    out = {r["row_id"]: r for r in df.withColumns(E.feature_columns()).collect()}
    assert out[1]["amount_to_oldbalance_ratio"] == pytest.approx(0.2)
    assert out[1]["amount_to_newbalance_ratio"] == pytest.approx(0.25)
    assert out[2]["is_zero_newbalanceOrig"] == 1 and out[2]["amount_to_newbalance_ratio"] == 0
    assert out[3]["is_zero_oldbalanceOrg"] == 1 and out[3]["log_oldbalanceOrg"] == 0
    assert out[4]["log_oldbalanceOrg"] == 0 and out[4]["balance_change_orig"] == 100
    assert out[5]["balance_change_orig"] is None and out[5]["amount_to_oldbalance_ratio"] == 0
    assert out[5]["log_oldbalanceOrg"] is None and out[5]["is_zero_oldbalanceOrg"] == 0
    assert out[6]["amount_to_oldbalance_ratio"] is None and out[6]["log_oldbalanceOrg"] == pytest.approx(math.log(501))


def test_split_quotas_known_counts():
    q = S.split_quotas({0: 1_088_427, 1: 1_745})
    assert (q["train"][0], q["train"][1]) == (761_899, 1_221)
    assert (q["validation"][0], q["validation"][1]) == (163_264, 262)
    assert (q["test"][0], q["test"][1]) == (163_264, 262)


def test_split_is_exact_and_ignores_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("row_id"), (F.col("id") % 37 == 0).cast("int").alias("isMoneyLaundering"))
    a = {r["row_id"]: r["split"] for r in S.stratified_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in S.stratified_split(df.repartition(7)).collect()}
    assert a == b
    counts = {}
    for rid, sp in a.items():
        counts[(sp, int(rid % 37 == 0))] = counts.get((sp, int(rid % 37 == 0)), 0) + 1
    q = S.split_quotas(S.class_counts(df))
    for sp in ("train", "validation", "test"):
        for c in (0, 1):
            assert counts.get((sp, c), 0) == q[sp][c]


def test_weights_and_plan(spark):
    df = spark.createDataFrame([(0,)] * 761_899 + [(1,)] * 1_221, "isMoneyLaundering int")
    plan = T.imbalance_plan(df).first()
    assert plan["positive_class_weight"] == pytest.approx(623.995905, abs=1e-6)
    assert plan["positives_after_smotenc"] == 38_094 and plan["synthetic_rows_needed"] == 36_873


def test_sample_keep_positives(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(110)], "row_id long, isMoneyLaundering int")
    out = S.sample_keep_positives(df, 5)
    assert out.where("isMoneyLaundering = 1").count() == 10 and out.where("isMoneyLaundering = 0").count() == 1


def test_median_and_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "amount double")
    med = T.fit_medians(df, ["amount"])
    assert med["amount"] == pytest.approx(2.5)
    st = T.scaling_table(df.where("amount is not null"), {"amount": 2.5}, ["amount"]).first()
    assert st["mean"] == pytest.approx(2.5) and st["std"] == pytest.approx(1.118034, abs=1e-6)


def test_one_hot_unseen_level_is_all_zero(spark):
    fit = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 1.0)], "type string, amount double")
    enc = T.Encoding({"amount": 0.0}, {"type": ["a", "b", "c"]}, ["amount"], ["type"])
    codes = [r["level"] for r in T.code_table(fit, ["type"]).orderBy("code").collect()]
    assert codes == ["a", "b", "c"]
    rows = spark.createDataFrame([("a", 1.0), ("zz", 1.0)], "type string, amount double").select(enc.vector().alias("v")).collect()
    assert rows[0]["v"][1:] == [1.0, 0.0, 0.0] and rows[1]["v"][1:] == [0.0, 0.0, 0.0]


def test_repeats_collapse_to_lowest_row_id(spark):
    cols = "row_id long, type string, amount double, category string, oldbalanceOrg double, newbalanceOrig double, hour int, day_of_week int, day_of_month int, month int, isMoneyLaundering int, nameOrig string"
    base = ("DEBIT", 1.0, "Food", None, 2.0, 1, 2, 3, 4, 0)
    df = spark.createDataFrame([(9, *base, "C1"), (4, *base, "C2")], cols)
    out = C.clean_payments(df).collect()
    assert len(out) == 1 and out[0]["row_id"] == 4


def test_leakage_guard():
    with pytest.raises(C.LeakageError):
        C.assert_no_leakage(["amount", "isFraud"])
