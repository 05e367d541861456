"""Turn vectors so that their leading components are uncorrelated and of equal size.

Each partition keeps a spectrum up to date, vector by vector; spectra are combined two by two.
Adding up many small errors, that spectrum is close but not exact, so one more pass projects the
covariance on its directions and solves the small problem that is left (Rayleigh-Ritz). Only
matrices of dimensions x dimensions leave a task, and no task takes more than the square root of them all.
"""

from __future__ import annotations

import io
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm import spectra
from payrisk.llm.spectra import Spectrum
from payrisk.llm.staging import stage
from payrisk.session import ship_by_value

#: Vectors whose spectrum one task works out.
TASK_VECTORS = 50_000
#: Directions with less than this share of the largest variance have none but rounding errors.
NO_VARIANCE = 1e-13


def _packed(arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, *arrays)
    return out.getvalue()


def _unpacked(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as f:
        return [f[name] for name in f.files]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def _summed(first, second):
    return [a + b for a, b in zip(first, second)]


def _joined(first, second):
    whole = Spectrum(int(first[0]), *first[1:])
    whole.merge(Spectrum(int(second[0]), *second[1:]))
    return [np.array(whole.n), whole.mean, whole.values, whole.vectors]


def _total(vectors: DataFrame, of_batches, join) -> list[np.ndarray]:
    """What ``of_batches`` makes of each partition, joined in two levels of tasks."""
    def one(batches):
        from pyspark import TaskContext

        state = of_batches(_matrix(b) for b in batches if b.num_rows)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "state": pa.array([_packed(state)], pa.binary())})

    def more(table):
        states = map(_unpacked, table.column("state").to_pylist())
        whole = next(states)
        for state in states:
            whole = join(whole, state)
        return pa.table({"part": pa.array([0], pa.int64()), "state": pa.array([_packed(whole)], pa.binary())})

    schema = "part long, state binary"
    groups = F.col("part") % max(1, int(vectors.rdd.getNumPartitions() ** 0.5))
    some = vectors.mapInArrow(one, schema).groupBy(groups).applyInArrow(more, schema)
    return _unpacked(some.groupBy("part").applyInArrow(more, schema).first().state)


def _spectrum(matrices):
    whole = None
    for x in matrices:
        whole = whole or Spectrum.empty(x.shape[1])
        for v in x:
            whole.add(v)
    return whole and [np.array(whole.n), whole.mean, whole.values, whole.vectors]


def _moments(centre: np.ndarray, directions: np.ndarray):
    """Sums and sums of products of the vectors' coordinates, seen from ``centre``."""
    def run(matrices):
        whole = None
        for x in matrices:
            y = (x - centre) @ directions
            new = [np.array(len(y)), y.sum(axis=0), y.T @ y]
            whole = _summed(whole, new) if whole else new
        return whole
    return run


def whiten(rows: DataFrame, column: str, components: int = 16) -> DataFrame:
    """``rows`` with the whitened coordinates of the vectors in ``column``.

    The covariance is that of the distinct vectors, so copies don't weigh more. Adds ``whitened``
    (array: at most ``components`` coordinates of mean 0 and variance 1, by falling variance
    before), ``explained`` (array: each one's share of all variance), ``n_fitted`` (distinct
    vectors) and ``identity_error`` (how far the covariance of ``whitened`` over the distinct vectors is from the
    identity, at most). Columns of these names are replaced. Rows go if the vector is
    null, holds a null or a number that is not finite, or is shorter than the longest.
    Directions without variance are left out, so equal vectors alone give empty arrays.
    An empty table stays empty.
    """
    for module in (spectra, sys.modules[__name__]):
        ship_by_value(module)
    spark = rows.sparkSession
    rows = rows.drop("whitened", "explained", "n_fitted", "identity_error")
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.withColumn("_vector", F.when(finite & (F.size(vector) > 0), vector)).where("_vector is not null")
    longest = usable.agg(F.max(F.size("_vector"))).first()[0]
    usable = usable.where(F.size("_vector") == (longest or 0))
    vectors = usable.select(F.col("_vector").alias("vector")).distinct()
    count = usable.count()
    vectors = stage(vectors.repartition(max(count // TASK_VECTORS, spark.sparkContext.defaultParallelism)), "vectors")
    n, error, explained, centre, turn = 0, 0.0, np.empty(0), np.zeros(longest or 0), np.zeros((longest or 0, 0))
    if count:
        _, centre, _, directions = _total(vectors, _spectrum, _joined)
        n, sums, products = _total(vectors, _moments(centre, directions), _summed)
        apart = sums / n
        variances, inner = np.linalg.eigh(products / n - np.outer(apart, apart))
        centre = centre + directions @ apart
        keep = np.flatnonzero(variances > NO_VARIANCE * max(variances[-1], 0.0))[::-1][:components]
        explained = variances[keep] / variances.sum() if len(keep) else np.empty(0)
        turn = directions @ inner[:, keep] / np.sqrt(variances[keep])
        _, sums, products = _total(vectors, _moments(centre, turn), _summed)
        error = float(np.abs(products / n - np.outer(sums / n, sums / n) - np.eye(len(keep))).max(initial=0.0))

    def run(batches):
        for batch in batches:
            flat = np.asarray(batch.column("_vector").flatten(), float).reshape(-1, len(centre))
            y = (flat - centre) @ turn
            whitened = pa.ListArray.from_arrays(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32) if y.shape[1] else np.zeros(len(y) + 1, np.int32), y.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), whitened], ["row", "whitened"])

    packed = usable.select(F.struct(*[f"`{c}`" for c in rows.columns]).alias("row"), "_vector")
    out = packed.mapInArrow(run, packed.select("row", F.col("_vector").alias("whitened")).schema)
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return out.select(*[F.col(f"row.`{c}`") for c in rows.columns], "whitened", shares.alias("explained"),
                      F.lit(int(n)).cast("long").alias("n_fitted"), F.lit(error).alias("identity_error"))
