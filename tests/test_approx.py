"""Approximate profiles stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from payrisk.plans import audit
from payrisk.sources.tables import read_payments


def _rank_ok(values, v, q, tol_rows):
    """Some position of ``v`` in the sorted values lies within tol_rows of rank q (n - 1)."""
    s = sorted(values)
    lo = sum(1 for x in s if x < v)
    hi = sum(1 for x in s if x <= v) - 1
    target = q * (len(s) - 1)
    return v in s and (lo - tol_rows <= target <= hi + tol_rows)


def test_profile_approx_against_exact(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {r["column_name"]: r for r in audit.audit_payments(spark, data_dir).collect()}
    approx = {r["column_name"]: r for r in audit.column_profile_approx(spark, data_dir).collect()}
    pay = read_payments(spark, data_dir)
    for name, e in exact.items():
        a = approx[name]
        for f in ("data_type", "missing_count", "missing_percent", "min", "max"):
            assert a[f] == e[f], (name, f)
        for f in ("mean", "std"):
            assert (a[f] is None and e[f] is None) or a[f] == pytest.approx(e[f], rel=1e-9)
        assert abs(a["distinct_values"] - e["distinct_values"]) <= max(1, 0.05 * e["distinct_values"]), name
        if a["median"] is not None and name in ("amount", "hour", "oldbalanceOrg"):
            vals = [r[0] for r in pay.select(name).where(f"{name} is not null").collect()]
            assert _rank_ok(vals, a["median"], 0.5, max(1, math.ceil(0.001 * len(vals)))), name


def test_identifier_cardinality_approx_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {r["column_name"]: r["distinct_values"] for r in audit.identifier_cardinality(spark, data_dir).collect()}
    approx = {r["column_name"]: r["distinct_values"] for r in audit.identifier_cardinality_approx(spark, data_dir).collect()}
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_describe_approx_keeps_exact_moments(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = {r["label"]: r for r in audit.describe_amount_by_class(spark, data_dir).collect()}
    approx = {r["label"]: r for r in audit.describe_amount_by_class_approx(spark, data_dir).collect()}
    pay = read_payments(spark, data_dir, ["amount", "isMoneyLaundering"])
    for label, e in exact.items():
        a = approx[label]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"]) and a["std"] == pytest.approx(e["std"])
        vals = [r[0] for r in pay.where(f"isMoneyLaundering = {label} and amount is not null").select("amount").collect()]
        for q, f in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, a[f], q, max(1, math.ceil(0.001 * len(vals)))), (label, f)


def test_profiles_keep_a_row_per_column_on_an_empty_table(spark):
    from payrisk.operators.profile import profile_columns

    empty = spark.createDataFrame([], "amount double, type string")
    for exact in (True, False):
        rows = {r["column_name"]: r for r in profile_columns(empty, ["amount", "type"], exact=exact).collect()}
        assert set(rows) == {"amount", "type"}
        for r in rows.values():
            assert (r["missing_count"], r["distinct_values"], r["min"], r["median"]) == (0, 0, None, None)
        assert rows["amount"]["data_type"] == "double" and rows["type"]["data_type"] == "string"
