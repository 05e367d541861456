"""Exact percentiles by distributed selection.

The wanted ranks are first enclosed between approximate percentiles. Values are then counted per
range, below and inside each enclosure, and only the few inside are looked at one by one. While an
enclosure still holds many different values, it is narrowed in the same way again, so no buffer ever
holds a column.
"""

from __future__ import annotations

import math
from typing import Dict, List, Sequence, Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values per enclosure that are brought to the driver.
FEW = 10_000
#: Steps of the approximate percentiles.
STEPS = 10_000


def percentiles(df: DataFrame, values: Dict[str, Column], at: Sequence[float], key: Column | None = None) -> Dict[Tuple, List[float]]:
    """Interpolated percentiles ``at`` (0 to 1) of each column in ``values``, for each value of ``key``.

    Returns {(name, key): [one number for each of ``at``]}. Nulls don't count; NaN is greater than any
    number. A column or key without values has no entry. ``key`` must have few values.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("v")) for n, c in values.items()])
    cells = df.select((F.lit(None).cast("string") if key is None else key).alias("key"), F.inline(pairs)).where("v is not null")
    spark = df.sparkSession
    targets = {}  # (name, key, place) -> [low, high, values below low, values inside]
    for r in cells.groupBy("name", "key").agg(F.count("*").alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).collect():
        for i in range(len(at)):
            targets[r["name"], r["key"], i] = [r["a"], r["b"], 0, r["n"]]
    size = {t: s[3] for t, s in targets.items()}
    rank = {t: math.floor((n - 1) * at[t[2]]) for t, n in size.items()}
    key_type = cells.schema["key"].dataType.simpleString()

    def inside(some) -> DataFrame:
        bounds = spark.createDataFrame([(*t, *map(float, targets[t][:2])) for t in some], f"name string, key {key_type}, i int, low double, high double")
        # At most columns x keys x percentiles rows.
        same = (cells["name"] == bounds["name"]) & cells["key"].eqNullSafe(bounds["key"]) & cells["v"].between(bounds["low"], bounds["high"])
        return cells.join(F.broadcast(bounds), same).select(bounds["name"], bounds["key"], "i", "v")

    wide = [t for t, s in targets.items() if s[3] > FEW and s[0] != s[1]]
    while wide:
        # One sketch for each enclosure; the wanted places are read from its even steps.
        even = [i / 1000 for i in range(1001)]
        sketch = {(r["name"], r["key"], r["i"]): r["p"] for r in inside(wide).groupBy("name", "key", "i").agg(
            F.percentile_approx("v", even, STEPS).alias("p")).collect()}
        cuts = []
        for t in wide:
            low, high, below, n = targets[t]
            place = (rank[t] - below) / n * 1000
            a, b = max(0, math.floor(place) - 1), min(1000, math.ceil(place + 1000 / n) + 1)
            cuts.append((*t, float(low if a == 0 else sketch[t][a]), float(high if b == 1000 else sketch[t][b])))
        new = spark.createDataFrame(cuts, f"name string, key {key_type}, i int, a double, b double")
        band = inside(wide).alias("x").join(F.broadcast(new).alias("c"), F.expr("x.name = c.name and x.key <=> c.key and x.i = c.i"))
        counts = band.groupBy("x.name", "x.key", "x.i", "a", "b").agg(
            F.count_if(F.col("v") < F.col("a")).alias("below"), F.count_if(F.col("v").between(F.col("a"), F.col("b"))).alias("n"))
        narrowed = False
        for r in counts.collect():
            t = (r["name"], r["key"], r["i"])
            below, last = targets[t][2] + r["below"], min(rank[t] + 1, size[t] - 1)
            if below <= rank[t] and last < below + r["n"] and r["n"] < targets[t][3]:
                targets[t] = [r["a"], r["b"], below, r["n"]]
                narrowed = True
        wide = [t for t in wide if targets[t][3] > FEW and targets[t][0] != targets[t][1]] if narrowed else []
    found: Dict[Tuple, Dict[float, int]] = {}
    for r in inside(targets).groupBy("name", "key", "i", "v").count().collect() if targets else []:
        found.setdefault((r["name"], r["key"], r["i"]), {})[r["v"]] = r["count"]
    out: Dict[Tuple, List[float]] = {}
    for t, counts in found.items():
        place, seen, near = (size[t] - 1) * at[t[2]], targets[t][2], []
        for v in sorted(counts, key=lambda v: (math.isnan(v), v)):
            seen += counts[v]
            while len(near) < 2 and rank[t] + len(near) < seen:
                near.append(v)
        low, high = near[0], near[-1]
        share = place - rank[t]
        out.setdefault(t[:2], [0.0] * len(at))[t[2]] = low if share == 0 or low == high else (1 - share) * low + share * high
    return out
