"""Incremental spectra and whitened vectors against direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm.spectra import Spectrum
from payrisk.llm.whitening import whiten

RNG = np.random.default_rng(7)
VECTORS = {
    "spread": RNG.normal(size=(300, 12)) * np.arange(1, 13),
    "far from the origin": np.floor(8 * RNG.normal(size=(300, 10))) + 1e6,
    "few values": RNG.integers(0, 2, size=(200, 6)).astype(float),
    "fewer vectors than dimensions": RNG.normal(size=(5, 9)),
    "equal variances": np.concatenate([np.eye(8), -np.eye(8)]),
    "flat": np.outer(RNG.normal(size=60), np.ones(5)),
    "all equal": np.full((20, 4), 3.0),
}


def spectrum_of(x):
    out = Spectrum.empty(x.shape[1])
    for v in x:
        out.add(v)
    return out


@pytest.mark.parametrize("name", VECTORS)
def test_spectrum_equals_that_of_the_scatter(name):
    x = VECTORS[name]
    apart = x - x.mean(axis=0)
    scatter = apart.T @ apart
    merged = spectrum_of(x[:len(x) // 3])
    merged.merge(spectrum_of(x[len(x) // 3:]))
    for got in (spectrum_of(x), merged):
        assert got.n == len(x)
        close = dict(abs=1e-8 * (1 + np.abs(scatter).max()))
        assert got.mean == pytest.approx(x.mean(axis=0), rel=1e-12)
        assert got.values == pytest.approx(np.linalg.eigvalsh(scatter), **close)
        assert (got.vectors * got.values) @ got.vectors.T == pytest.approx(scatter, **close)
        assert got.vectors.T @ got.vectors == pytest.approx(np.eye(x.shape[1]), abs=1e-12)


@pytest.mark.parametrize("name", ["spread", "far from the origin", "fewer vectors than dimensions", "all equal"])
def test_whitened_vectors(spark, name):
    x = np.unique(VECTORS[name], axis=0)
    # A third of all rows is one vector, which counts once.
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, np.repeat(x[:1], len(x) // 2, axis=0)]))]
    rows += [(-1, None), (-2, [None] * x.shape[1]), (-3, [float("nan")] * x.shape[1]), (-4, [float("inf")] * x.shape[1]), (-5, [1.0]), (-6, [])]
    df = spark.createDataFrame(rows, "id int, v array<double>").repartition(4).withColumn("explained", F.lit("clash"))
    got = sorted(whiten(df, "v", 4).collect(), key=lambda r: r.id)
    assert [r.id for r in got] == list(range(len(rows) - 6))
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    k = min(4, (values > 1e-9).sum())
    want = apart @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    have = np.array([r.whitened for r in got[:len(x)]]).reshape(len(x), k)
    assert np.abs(have) == pytest.approx(np.abs(want), abs=1e-7)
    assert [r.whitened for r in got[len(x):]] == [got[0].whitened] * (len(got) - len(x))
    assert got[0].n_fitted == len(x) and got[0].identity_error < 1e-9
    assert got[0].explained == pytest.approx((values[::-1][:k] / values.sum()).tolist())


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "id int, v array<float>")
    assert whiten(df, "v").count() == whiten(df.limit(0), "v").count() == 0
