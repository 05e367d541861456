"""Networks, account histories and calibration against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators.calibration import calibrate, fit_curve
from payrisk.operators.networks import connected
from payrisk.plans import accounts
from payrisk.sources.tables import read_payments


def joined(links):
    """The lowest member of each account's group, by union-find."""
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_networks_equal_union_find(spark):
    # Made-up links: a long chain in mixed order, a star, payments to oneself, repeats and random groups.
    rng = random.Random(9)
    chain = [f"C{i:03d}" for i in rng.sample(range(200), 60)]
    links = list(zip(chain, chain[1:])) + [("M500", f"S{i}") for i in range(40)] + [("Z1", "Z1"), ("Z2", "Z2"), ("Z2", "Z3")]
    links += [(f"R{rng.randrange(80)}", f"R{rng.randrange(80)}") for _ in range(45)] + links[:9]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a string, b string")
    assert {tuple(r) for r in connected(df).collect()} == set(joined(links).items())
    assert connected(df.limit(0)).count() == 0


def test_laundering_networks_count_each_payment_once(spark, data_root):
    for folder in ("sf0.1", "odd"):
        rows = [r.asDict() for r in read_payments(spark, f"{data_root}/{folder}").where("isMoneyLaundering = 1").collect()]
        paid = {tuple(v for k, v in r.items() if k not in ("row_id", "step")): r for r in rows}.values()
        network = joined([(r["nameOrig"], r["nameDest"]) for r in paid])
        got = accounts.laundering_networks(spark, f"{data_root}/{folder}").collect()
        assert {r.account: r.network_id for r in got} == network and len(got) == len(network)
        for r in got:
            own = [p for p in paid if network[p["nameOrig"]] == r.network_id]
            known = [p["amount"] for p in own if p["amount"] is not None]
            assert r.account_payments == sum(r.account in (p["nameOrig"], p["nameDest"]) for p in own)
            assert (r.network_accounts, r.network_payments) == (list(network.values()).count(r.network_id), len(own))
            assert r.network_amount == (pytest.approx(sum(known)) if known else None)


def test_history_equals_a_search(spark):
    # Made-up payments: one account has a third of them, many fall in the same hour, some have no time or amount.
    rng = random.Random(2)
    rows = [(i, "hot" if i % 3 == 0 else f"C{rng.randrange(12)}", f"M{rng.randrange(6)}", rng.choice([None, 1.5, 20.0]), rng.choice([None, *range(0, 2000, 7)]))
            for i in range(600)]
    got = {r.row_id: tuple(r)[1:] for r in accounts.history(spark.createDataFrame(rows, "row_id long, nameOrig string, nameDest string, amount double, at long")).collect()}
    assert len(got) == len(rows)
    for i, name, to, _, at in rows:
        if at is None:
            assert got[i] == (None,) * 4
            continue
        past = [r for r in rows if r[1] == name and r[4] is not None and r[4] < at]
        near = [r for r in past if r[4] >= at - 720]
        want = len(near), sum(r[3] or 0 for r in near), at - max(r[4] for r in past) if past else None, any(r[2] == to for r in past)
        assert got[i] == (want[0], pytest.approx(want[1]), *want[2:])


def test_payment_times_have_no_clock_changes(spark, data_root):
    row = accounts.account_history_features(spark, f"{data_root}/sf0.01")
    assert row.count() == accounts.cleaned(spark, f"{data_root}/sf0.01").count()
    at = spark.sql("select timestampdiff(HOUR, timestamp_ntz'2026-01-01 00:00:00', try_make_timestamp_ntz(2026, m, d, h, 0, 0)) at from values (3, 29, 5), (2, 30, 1) t(m, d, h)")
    assert [r.at for r in at.collect()] == [(dt.datetime(2026, 3, 29, 5) - dt.datetime(2026, 1, 1)).days * 24 + 5, None]


def test_curve_equals_plain_pooling(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(4000), 2)
    labels = (rng.random(4000) < 0.2 + 0.5 * scores ** 2 + 0.2 * np.sin(9 * scores)).astype(int)
    df = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "risk_score double, y int").repartition(7)
    # The pooled value of a score is the greatest over starts of the least over ends of the mean between them.
    at = np.unique(scores)
    n, p = (np.array([w[scores == s].sum() for s in at], float) for w in (np.ones(4000), labels))
    mean = lambda a, b: p[a:b + 1].sum() / n[a:b + 1].sum()
    want = [max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))]
    curve = fit_curve(df)
    got = {r.risk_score: r.calibrated for r in calibrate(df, curve).collect()}
    assert [got[s] for s in at] == pytest.approx(want)
    assert fit_curve(df.unionByName(df)) == curve
    new = spark.createDataFrame([(-1.0,), (2.0,)], "risk_score double")
    assert [r.calibrated for r in calibrate(new, curve).orderBy("risk_score").collect()] == pytest.approx([want[0], want[-1]])
    assert calibrate(new, fit_curve(df.limit(0))).where(F.col("calibrated").isNotNull()).isEmpty()
