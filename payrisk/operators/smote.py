"""SMOTENC: synthetic minority rows for mixed numeric and nominal features.

Rules (Chawla et al., 2002): distance is the squared Euclidean distance over
the (standardised) numerics plus m^2 for each differing nominal, with m the
median of the minority's per-feature standard deviations. Each synthetic row
takes a minority row x, one of its k nearest other minority rows b and one
u in [0, 1): numerics are x + u (b - x); each nominal is the most common value
among x's k neighbours (lowest level on ties).

The k-NN search is exact but skips most of the work. Rows are dealt to blocks by
their nearest pivot, so a block is a ball with a centre and a radius. Each block first looks for
neighbours among its own rows; how far a row had to go bounds what another block could still
offer it, so it only visits the blocks whose balls reach that near. Two blocks with visits between them meet in
one task (``cogroup`` + ``applyInPandas``), which emits only each query's k best; a final
aggregate keeps the k best over all. Memory per task is two blocks. Draws are hash-based, so
the output ignores partitioning.
"""

from __future__ import annotations

import math
import statistics
import sys
from typing import List

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.ordering import hash_bucket, hash_order, prefix_digits, ranked
from payrisk.operators.preprocess import synthetic_target
from payrisk.roles import TARGET
from payrisk.session import ship_by_value

#: Rows per block; a distance matrix of two blocks takes 32 MB.
BLOCK_ROWS = 2_000


class TooFewMinorityRows(ValueError):
    """SMOTENC needs more minority rows than neighbours."""


def _block_knn(k: int, m2: float, dims: int):
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({"qid": [], "rid": [], "dist": []})
        r = r.sort_values("r_id")
        qx = np.stack(q["x"].to_numpy()).astype(float).reshape(len(q), dims)
        rx = np.stack(r["r_x"].to_numpy()).astype(float).reshape(len(r), dims)
        d = (qx * qx).sum(1)[:, None] + (rx * rx).sum(1)[None, :] - 2.0 * qx @ rx.T
        np.maximum(d, 0.0, out=d)
        for col in ("c0", "c1"):
            qa = q[col].to_numpy(dtype=object)
            ra = r["r_" + col].to_numpy(dtype=object)
            d += m2 * (qa[:, None] != ra[None, :])
        qid = q["id"].to_numpy()
        rid = r["r_id"].to_numpy()
        d[qid[:, None] == rid[None, :]] = np.inf
        take = min(k, len(r))
        # The smallest distances, and among equal ones the smallest ids, whatever order rows came in.
        limit = np.partition(d, take - 1, axis=1)[:, take - 1:take]
        closer, equal = d < limit, d == limit
        keep = closer | (equal & (equal.cumsum(axis=1) <= take - closer.sum(axis=1, keepdims=True)))
        idx = np.nonzero(keep)[1].reshape(len(q), take)
        rows_q = np.repeat(qid, idx.shape[1])
        rows_r = rid[idx].ravel()
        dist = np.take_along_axis(d, idx, axis=1).ravel()
        keep = np.isfinite(dist)
        return pd.DataFrame({"qid": rows_q[keep], "rid": rows_r[keep], "dist": dist[keep]})

    return run


def _deal(pivots: np.ndarray, dims: int):
    """Each row's nearest pivot and the distance to it."""
    def run(batches):
        for rows in batches:
            x = np.stack(rows["x"].to_numpy()).astype(float).reshape(len(rows), dims) if len(rows) else np.empty((0, dims))
            ball, far = np.zeros(len(x), np.int64), np.zeros(len(x))
            for a in range(0, len(x), BLOCK_ROWS):
                part = x[a:a + BLOCK_ROWS]
                d = (part * part).sum(1)[:, None] + (pivots * pivots).sum(1) - 2.0 * part @ pivots.T
                ball[a:a + BLOCK_ROWS] = d.argmin(axis=1)
                far[a:a + BLOCK_ROWS] = np.sqrt(((part - pivots[d.argmin(axis=1)]) ** 2).sum(1))
            yield rows.assign(ball=ball, far=far)

    return run


def reached(x: np.ndarray, reach: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Which balls (columns) may hold a row nearer to each of ``x`` than its ``reach``."""
    gap = np.sqrt(np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2.0 * x @ centres.T, 0.0)) - radius
    # Rounding must not hide a neighbour.
    return gap <= reach[:, None] + 1e-6 * (1 + np.abs(gap))


def _visit(centres: np.ndarray, radius: np.ndarray, dims: int):
    """Each row once for every other block that it has to look into."""
    def run(batches):
        for rows in batches:
            for a in range(0, len(rows), BLOCK_ROWS):
                part = rows.iloc[a:a + BLOCK_ROWS]
                near = reached(np.stack(part["x"].to_numpy()).astype(float).reshape(len(part), dims), part["reach"].to_numpy(), centres, radius)
                near[np.arange(len(part)), part["block"]] = False
                who, other = np.nonzero(near)
                yield part.iloc[who].assign(other=other.astype(np.int32))

    return run


def nearest_neighbours(minority: DataFrame, id_col: str, x_col: str, nominal: List[str], k: int, m2: float, dims: int) -> DataFrame:
    """(qid, rid, dist, nn) for each minority row's k nearest other minority rows."""
    ship_by_value(sys.modules[__name__])
    spark = minority.sparkSession
    rows = minority.select(F.col(id_col).cast("long").alias("id"), F.col(x_col).alias("x"), F.col(nominal[0]).alias("c0"), F.col(nominal[1]).alias("c1"))
    n = rows.count()
    # One pivot for each block's worth of rows.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(max(1, math.ceil(n / BLOCK_ROWS))).select("x").collect()
    pivots = np.array([r["x"] for r in chosen], float).reshape(len(chosen), dims)
    balls = rows.mapInPandas(_deal(pivots, dims), f"{rows._jdf.schema().toDDL()}, ball long, far double").persist()
    sizes = {r["ball"]: (math.ceil(r["n"] / BLOCK_ROWS), r["far"]) for r in balls.groupBy("ball").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect()}
    # A ball with more rows than a task takes is several blocks with one centre.
    first, blocks = {}, []
    for ball, (parts, far) in sorted(sizes.items()):
        first[ball] = (len(blocks), parts)
        blocks += [(ball, far)] * parts
    places = spark.createDataFrame([(b, *v) for b, v in first.items()], "ball long, first int, parts int")
    dealt = balls.join(F.broadcast(places), "ball").withColumn("block", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int"))

    def meet(queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """``pairs`` (block, other) are the blocks that some query (with block and other) brings together."""
        others = dealt.select(F.col("id").alias("r_id"), F.col("x").alias("r_x"), F.col("c0").alias("r_c0"), F.col("c1").alias("r_c1"), F.col("block").alias("r_other"))
        others = others.join(pairs.select(F.col("block").alias("r_block"), F.col("other").alias("r_other")), "r_other")
        return queries.select("id", "x", "c0", "c1", "block", "other").groupBy("block", "other").cogroup(others.groupBy("r_block", "r_other")).applyInPandas(
            _block_knn(k, m2, dims), "qid long, rid long, dist double")

    alone = spark.createDataFrame([(b, b) for b in range(len(blocks))], "block int, other int")
    near = meet(dealt.withColumn("other", F.col("block")), alone)
    if len(blocks) > 1:
        near = near.persist()
        found = near.groupBy(F.col("qid").alias("id")).agg(F.max("dist").alias("d"), F.count("*").alias("n"))
        reach = F.when(F.col("n") == k, F.sqrt("d")).otherwise(float("inf"))
        asking = dealt.join(found, "id", "left").select("id", "x", "c0", "c1", "block", reach.alias("reach"))
        centres, radius = pivots[[b for b, _ in blocks]], np.array([far for _, far in blocks])
        visits = asking.mapInPandas(_visit(centres, radius, dims), f"{asking._jdf.schema().toDDL()}, other int").persist()
        near = near.unionByName(meet(visits, visits.select("block", "other").distinct()))
    w = Window.partitionBy("qid").orderBy("dist", "rid")
    return near.withColumn("nn", F.row_number().over(w)).where(F.col("nn") <= k)


def _uniform(seed: int, purpose: str, col: str):
    """A seeded uniform draw in [0, 1) from a hash of ``col``."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col(col))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def smote_nc(
    rows: DataFrame,
    numeric: List[str],
    nominal: List[str],
    ratio: float = 0.05,
    k: int = 5,
    seed: int = 42,
    target: str = TARGET,
    id_col: str = "row_id",
) -> DataFrame:
    """Synthetic positives so that positives reach ``floor(ratio * negatives)``.

    ``rows`` are training rows with standardised numeric columns, nominal
    columns and the target. Returns the synthetic rows (numeric and nominal
    columns). Fails when there are no more minority rows than ``k``; returns
    no rows when the ratio is already met.
    """
    if id_col not in rows.columns:
        raise ValueError(f"SMOTENC needs a stable row identity column {id_col!r}")
    counts = {r[0]: r[1] for r in rows.groupBy(target).count().collect()}
    pos, neg = int(counts.get(1, 0)), int(counts.get(0, 0))
    need = synthetic_target(neg, ratio) - pos
    out_cols = [*numeric, *nominal]
    if need <= 0:
        return rows.where(F.lit(False)).select(*out_cols)
    if pos <= k:
        raise TooFewMinorityRows(f"{pos} minority rows, need more than k={k}")
    minority = rows.where(F.col(target) == 1).select(
        id_col, F.array(*[F.col(c).cast("double") for c in numeric]).alias("x"), *nominal
    )
    stds = minority.select(F.posexplode("x").alias("j", "v")).groupBy("j").agg(F.stddev_pop("v").alias("s")).collect()
    m = statistics.median([float(r["s"] or 0.0) for r in stds]) if stds else 0.0
    knn = nearest_neighbours(minority, id_col, "x", nominal, k, m * m, len(numeric)).persist()
    # Majority vote of each nominal over the k neighbours; ties to the lowest level.
    nb = knn.join(minority.select(F.col(id_col).alias("rid"), *[F.col(c).alias(f"_v_{c}") for c in nominal]), "rid")
    votes = None
    for c in nominal:
        v = nb.where(F.col(f"_v_{c}").isNotNull()).groupBy("qid", f"_v_{c}").count()
        best = v.groupBy("qid").agg(
            F.min_by(F.col(f"_v_{c}"), F.struct((-F.col("count")).alias("a"), F.col(f"_v_{c}").alias("b"))).alias(c)
        )
        votes = best if votes is None else votes.join(best, "qid", "full")
    # Dense 1-based index over minority rows in seeded hash order, to draw seeds uniformly.
    indexed = ranked(
        minority.withColumn("_h", hash_order(seed, "smote-seed", id_col)),
        [], hash_bucket(F.col("_h"), prefix_digits(pos)), [F.col("_h"), F.col(id_col)], "_idx",
    ).drop("_h")
    spark = rows.sparkSession
    draws = spark.range(need).select(
        F.col("id").alias("j"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-row"), F.col("id")), F.lit(pos)) + 1).alias("_idx"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-nn"), F.col("id")), F.lit(k)) + 1).alias("nn"),
        _uniform(seed, "smote-step", "id").alias("u"),
    )
    seeded = draws.join(indexed.select("_idx", F.col(id_col).alias("qid"), F.col("x").alias("xs")), "_idx")
    # A row has fewer than k neighbours only when the minority is tiny; fall back to its last one.
    have = knn.groupBy("qid").agg(F.max("nn").alias("_kmax"))
    seeded = seeded.join(have, "qid").withColumn("nn", F.least(F.col("nn"), F.col("_kmax")))
    picked = seeded.join(knn.select("qid", "nn", "rid"), ["qid", "nn"]).join(
        minority.select(F.col(id_col).alias("rid"), F.col("x").alias("xb")), "rid"
    )
    mixed = picked.select(
        "qid", F.zip_with("xs", "xb", lambda a, b: a + F.col("u") * (b - a)).alias("xn")
    ).join(votes, "qid", "left")
    return mixed.select(*[F.col("xn")[i].alias(c) for i, c in enumerate(numeric)], *nominal)
