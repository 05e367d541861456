"""Profiling and leakage audit of the raw payments table.

Each operator takes the payments DataFrame (NaN already NULL) and returns a
small evidence table. Statistics are computed in wide single-pass aggregates
with map-side partial aggregation; only the one-row result is reshaped.

Exact distinct counts and exact percentiles hold per-value state and are the
expensive part at scale; each has an ``approx`` twin built on HyperLogLog++
(``approx_count_distinct``) and Greenwald-Khanna (``percentile_approx``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from payrisk.functions.columns import count_if, joined_sorted_ints, rows_of
from payrisk.functions.selection import percentiles
from payrisk.roles import EXPECTED_COLUMNS, HEAVY_TEXT, ROW_ID, TARGET

# Relative standard deviation for HyperLogLog++: two standard deviations stay
# under a 5 % relative error, i.e. 95 % confidence.
APPROX_RSD = 0.02
# percentile_approx accuracy: rank error at most n / 10,000.
APPROX_ACCURACY = 10_000

PERCENTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


class MissingColumnsError(ValueError):
    """Raised when expected columns or the target are absent."""


def check_schema(df: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS, target: str = TARGET) -> list:
    """Fail on missing expected columns or target; return the unexpected names."""
    cols = set(df.columns)
    missing = [c for c in expected if c not in cols]
    if target not in cols:
        missing.append(target)
    if missing:
        raise MissingColumnsError(f"missing columns: {sorted(set(missing))}")
    return sorted(c for c in df.columns if c not in set(expected) and c != ROW_ID)


def dataset_shape(df: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS) -> DataFrame:
    """Rows and which expected columns are present, skipped or unexpected."""
    cols = df.columns
    missing = sorted(c for c in expected if c not in cols)
    unexpected = sorted(c for c in cols if c not in set(expected) and c != ROW_ID)
    skipped = HEAVY_TEXT if HEAVY_TEXT in cols else ""
    loaded = len(cols) - (1 if skipped else 0)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(cols)).cast("int").alias("columns_in_table"),
        F.lit(loaded).cast("int").alias("columns_loaded"),
        F.lit(skipped).alias("skipped_columns"),
        F.lit(", ".join(missing)).alias("missing_columns"),
        F.lit(", ".join(unexpected)).alias("unexpected_columns"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column from one stacked aggregate.

    Values are stacked as (column_name, number, text) and grouped, which
    combines repeats map-side; a second small aggregate counts per column.
    Mixing exact distinct counts with other aggregates in one ``agg`` would
    make Spark evaluate every other aggregate per expanded group instead.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("double") if isinstance(types[c], NumericType) else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if isinstance(types[c], NumericType) else F.col(c).cast("string")).alias("txt"),
        )
        for c in columns
    ])
    stacked = df.select(F.inline(cells)).where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    per_value = stacked.groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("_c"))
    counted = per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    # One row per profiled column: a bound set by the schema, not the data.
    return _column_table(df, columns).drop("data_type").join(
        F.broadcast(counted), "column_name", "left"
    ).fillna(0, ["distinct_values"])


def _column_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, data_type) of ``columns`` as a literal table (no scan, no Python rows)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c].simpleString()).alias("data_type")) for c in columns
    ])
    return df.sparkSession.range(1).select(F.inline(rows))


def profile_columns(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Per column: type, missing count and %, distinct values, numeric summary.

    ``exact=False`` swaps the distinct count for HyperLogLog++ and the median
    for an approximate one whose rank is within n / 10,000 of the middle
    (see ``_approx_profile``).
    """
    if not exact:
        return _approx_profile(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    numbers = {c: F.col(c) for c in columns if isinstance(types[c], NumericType)}
    medians = percentiles(df, numbers, [0.5]) if numbers else {}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(count_if(col.isNull()).alias(f"_miss{i}"))
        if isinstance(types[c], NumericType):
            x = col.cast("double")
            aggs += [
                F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}"), F.avg(x).alias(f"_mean{i}"),
                F.stddev_samp(x).alias(f"_std{i}"),
            ]
    wide = df.agg(*aggs)
    nul = F.lit(None).cast("double")
    rows = []
    for i, c in enumerate(columns):
        numeric = isinstance(types[c], NumericType)
        stat = (lambda s, i=i: F.col(f"_{s}{i}")) if numeric else (lambda s: nul)
        rows.append((
            # A sum over no rows is NULL; an empty table has no missing cells.
            F.lit(c), F.lit(types[c].simpleString()), F.coalesce(F.col(f"_miss{i}"), F.lit(0)).cast("bigint"),
            F.round(F.when(F.col("_n") > 0, 100.0 * F.col(f"_miss{i}") / F.col("_n")).otherwise(0.0), 6),
            stat("min"), stat("max"), stat("mean"), F.lit(medians.get((c, None), [None])[0]).cast("double"), stat("std"),
        ))
    names = ["column_name", "data_type", "missing_count", "missing_percent",
             "min", "max", "mean", "median", "std"]
    out = wide.select(F.inline(rows_of(names, rows)))
    dist = distinct_counts(df, columns)
    return out.join(dist, "column_name").select(*PROFILE_COLUMNS)


PROFILE_COLUMNS = ["column_name", "data_type", "missing_count", "missing_percent", "distinct_values",
                   "min", "max", "mean", "median", "std"]


def _approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The profile with HyperLogLog++ distinct counts and approximate medians, in one scan.

    Cells are stacked as (column_name, number, text) and every statistic is
    grouped by column name, so the plan holds one sketch of each kind however
    many columns there are (a sketch per column in one wide aggregate makes a
    plan whose size grows with columns x sketch registers). The few groups
    combine map-side, so only one partial row per column and task is shuffled.
    Distinct values are counted on a 64-bit hash of the cell, with -0.0 read
    as 0.0 as grouping does.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("double") if isinstance(types[c], NumericType) else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if isinstance(types[c], NumericType) else F.col(c).cast("string")).alias("txt"),
        )
        for c in columns
    ])
    num, txt = F.col("num"), F.col("txt")
    key = (
        F.when(num.isNotNull(), F.xxhash64(F.when(num == 0.0, F.lit(0.0)).otherwise(num)))
        .when(txt.isNotNull(), F.xxhash64(txt))
    )
    stacked = df.select(F.inline(cells))
    g = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(num.isNull() & txt.isNull()).alias("missing_count"),
        F.approx_count_distinct(key, APPROX_RSD).alias("distinct_values"),
        F.min(num).alias("min"), F.max(num).alias("max"), F.avg(num).alias("mean"),
        F.percentile_approx(num, 0.5, APPROX_ACCURACY).alias("median"),
        F.stddev_samp(num).alias("std"),
    )
    pct = F.round(F.when(F.col("_n") > 0, 100.0 * F.col("missing_count") / F.col("_n")).otherwise(0.0), 6)
    # One row per profiled column (a bound set by the schema); an empty table keeps its rows.
    return _column_table(df, columns).join(F.broadcast(g), "column_name", "left").select(
        "column_name", "data_type", F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce(pct, F.lit(0.0)).alias("missing_percent"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min", "max", "mean", "median", "std",
    )


def duplicate_counts(df: DataFrame, columns: Sequence[str], ignore: str = "step") -> DataFrame:
    """Surplus repeated rows over ``columns``, and again without ``ignore``.

    The first aggregate collapses copies map-side, so even a group of copies
    holding a large share of the table shrinks before the shuffle. The second
    aggregate runs on the already-collapsed rows.
    """
    rest = [c for c in columns if c != ignore]
    full = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    partial = full.groupBy(*rest).agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_g"))
    return partial.agg(
        (F.sum("_c") - F.sum("_g")).cast("bigint").alias("duplicate_rows_all_loaded_columns"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows_ignoring_step"),
    ).fillna(0)


def class_balance(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Count and share per class (both present) and the negative:positive ratio."""
    y = F.col(target)
    agg = df.agg(count_if(y == 0).alias("neg"), count_if(y == 1).alias("pos"))
    n = F.col("neg") + F.col("pos")
    ratio = F.round(F.col("neg") / F.greatest(F.col("pos"), F.lit(1)), 2)
    rows = rows_of(["label", "count"], [(F.lit(0), F.col("neg")), (F.lit(1), F.col("pos"))])
    out = agg.select(n.alias("_n"), ratio.alias("imbalance_ratio"), F.inline(rows))
    return out.select(
        "label", "count",
        F.round(F.when(F.col("_n") > 0, 100.0 * F.col("count") / F.col("_n")).otherwise(0.0), 6).alias("percent"),
        "imbalance_ratio",
    )


def target_rate_by(df: DataFrame, key: str, target: str = TARGET) -> DataFrame:
    """Transactions, positives and positive rate per value of ``key``."""
    d = df.where(F.col(key).isNotNull() & F.col(target).isNotNull())
    g = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"), count_if(F.col(target) == 1).alias("laundering_positive")
    )
    return g.withColumn("positive_rate", F.col("laundering_positive") / F.col("transactions"))


def label_crosstab(df: DataFrame, proxy: str = "isFraud", target: str = TARGET) -> DataFrame:
    """Zero-filled 2 x 2 table of a proxy label against the target."""
    p, y = F.col(proxy), F.col(target)
    agg = df.agg(
        count_if((p == 0) & (y == 0)).alias("a"), count_if((p == 0) & (y == 1)).alias("b"),
        count_if((p == 1) & (y == 0)).alias("c"), count_if((p == 1) & (y == 1)).alias("d"),
    )
    rows = rows_of([proxy, "target_0", "target_1"], [
        (F.lit(0), F.col("a"), F.col("b")), (F.lit(1), F.col("c"), F.col("d")),
    ])
    return agg.select(F.inline(rows))


def score_leakage(df: DataFrame, col: str = "fraud_probability", target: str = TARGET) -> DataFrame:
    """Missing share of a suspect score and its mean in each class."""
    x, y = F.col(col), F.col(target)
    return df.agg(
        count_if(x.isNull()).alias("missing_count"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(y == 1, x)).alias("mean_when_positive"),
        F.avg(F.when(y == 0, x)).alias("mean_when_negative"),
    ).select(
        "missing_count",
        F.round(F.when(F.col("_n") > 0, 100.0 * F.col("missing_count") / F.col("_n")).otherwise(0.0), 4).alias("missing_percent"),
        "mean_when_positive", "mean_when_negative",
    )


def categorical_levels(df: DataFrame, columns: Sequence[str] = ("type", "category"), target: str = TARGET) -> DataFrame:
    """Per (column, level): count, share of all rows, positive rate among labelled rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
    long = df.select(F.inline(pairs), F.col(target).alias("_y"))
    g = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("count"),
        count_if(F.col("_y").isNotNull()).alias("_lab"),
        count_if(F.col("_y") == 1).alias("_pos"),
    )
    n = F.sum("count").over(Window.partitionBy("column_name"))
    return g.withColumn("_n", n).where(F.col("level").isNotNull()).select(
        "column_name", "level", "count",
        F.round(100.0 * F.col("count") / F.col("_n"), 4).alias("percent_of_rows"),
        F.round(F.when(F.col("_lab") > 0, F.col("_pos") / F.col("_lab")), 6).alias("laundering_positive_rate"),
    )


def identifier_cardinality(df: DataFrame, columns: Sequence[str] = ("nameOrig", "nameDest"), exact: bool = True) -> DataFrame:
    """Distinct values per identifier column and their share of all rows."""
    def distinct(c):
        return F.count_distinct(c) if exact else F.approx_count_distinct(c, APPROX_RSD)

    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[distinct(c).alias(f"_d{i}") for i, c in enumerate(columns)])
    rows = rows_of(["column_name", "distinct_values"], [(F.lit(c), F.col(f"_d{i}").cast("bigint")) for i, c in enumerate(columns)])
    return agg.select("_n", F.inline(rows)).select(
        "column_name", "distinct_values",
        F.round(F.when(F.col("_n") > 0, F.col("distinct_values") / F.col("_n")).otherwise(0.0), 6).alias("distinct_ratio"),
    )


def temporal_coverage(df: DataFrame) -> DataFrame:
    """Step range and distinct steps, hour range, months and weekdays present."""
    return df.agg(
        F.min("step").cast("int").alias("step_min"), F.max("step").cast("int").alias("step_max"),
        F.count_distinct("step").cast("bigint").alias("unique_steps"),
        F.min("hour").cast("int").alias("hour_min"), F.max("hour").cast("int").alias("hour_max"),
        joined_sorted_ints(F.col("month")).alias("months_present"),
        joined_sorted_ints(F.col("day_of_week")).alias("day_of_week_present"),
    )


def describe_by_class(df: DataFrame, col: str = "amount", target: str = TARGET, exact: bool = True) -> DataFrame:
    """Per class: count, mean, sample std, min, 25/50/75/95/99 % and max of ``col``."""
    d = df.where(F.col(target).isNotNull() & F.col(col).isNotNull())
    x, label = F.col(col).cast("double"), F.col(target).cast("int")
    g = d.groupBy(label.alias("label")).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), *([] if exact else [F.percentile_approx(x, list(PERCENTILES), APPROX_ACCURACY).alias("_p")]),
    )
    if exact:
        found = [(k, p) for (_, k), p in percentiles(d, {col: x}, PERCENTILES, label).items()]
        g = g.join(df.sparkSession.createDataFrame(found, "label int, _p array<double>"), "label")
    names = ["p25", "p50", "p75", "p95", "p99"]
    return g.select(
        "label", "count", "mean", "std", "min",
        *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)], "max",
    )


def audit_text(df: DataFrame, col: str = HEAVY_TEXT, limit=200, keywords=("risk_score", "layering")) -> DataFrame:
    """Lengths of a heavy text column and whether it embeds leaking fields.

    With ``limit`` the audit covers the rows with the smallest ``row_id``
    (a top-k, not a sort of the table).
    """
    d = df.select(ROW_ID, col)
    if limit is not None:
        d = d.orderBy(ROW_ID).limit(limit)
    length = F.length(col)
    aggs = [
        F.count(F.lit(1)).alias("sampled_rows" if limit is not None else "rows"),
    ]
    if limit is None:
        aggs.append(F.count(col).alias("non_null_rows"))
    aggs += [F.floor(F.avg(length)).cast("bigint").alias("mean_characters_per_row"),
             F.max(length).cast("bigint").alias("max_characters_per_row")]
    for k in keywords:
        hit = F.col(col).contains(k)
        if limit is not None:
            aggs.append(F.coalesce(F.bool_or(hit), F.lit(False)).alias(f"contains_{k}_field"))
        else:
            aggs.append(count_if(hit).alias(f"rows_with_{k}"))
    return d.agg(*aggs)


def class_histogram(df: DataFrame, col: str = "amount", target: str = TARGET, bins: int = 60) -> DataFrame:
    """Density of ln(1 + col) in ``bins`` equal bins over each class's own range.

    Bin b holds lo + b w <= x < lo + (b + 1) w, the last also holding hi. Per
    class ranges are a tiny aggregate joined back to the rows.
    """
    d = df.where(F.col(target).isNotNull() & F.col(col).isNotNull()).select(
        F.col(target).cast("int").alias("label"), F.log1p(F.col(col)).alias("x")
    ).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = d.groupBy("label").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("w", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(1.0))
    j = d.join(stats.select("label", "lo", "w"), "label")
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(k):
        return F.col("lo") + k * F.col("w")

    j = j.withColumn("_b", b)
    j = j.withColumn("_b", F.when(F.col("x") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    j = j.withColumn(
        "_b", F.when((F.col("_b") < bins - 1) & (F.col("x") >= edge(F.col("_b") + 1)), F.col("_b") + 1).otherwise(F.col("_b"))
    )
    counts = j.groupBy("label", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("label", "lo", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["label", "bin"], "left").fillna(0, ["count"])
    return out.select(
        "label", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / (F.col("n") * F.col("w"))).alias("density"),
    )
