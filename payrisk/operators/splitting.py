"""Exact stratified splits, seeded samples and folds, independent of partitioning.

Class quotas are computed from a tiny class-count aggregate on the driver.
Rows are then ranked inside their class in seeded hash order (see
``payrisk.functions.ordering``) and compared with the quotas, so the split is
exact, reproducible for a seed, and unchanged by repartitioning. ``randomSplit``
and ``sampleBy`` give only approximate sizes and depend on partitioning.
"""

from __future__ import annotations

from typing import Dict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import literal_table
from payrisk.functions.ordering import hash_bucket, hash_order, prefix_digits, ranked
from payrisk.roles import ROW_ID, TARGET

SPLITS = ("train", "validation", "test")


def class_counts(df: DataFrame, target: str = TARGET) -> Dict[int, int]:
    """Rows per class (a small aggregate brought to the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(target).count().collect() if r[0] is not None}


def largest_remainder(counts: Dict[int, int], total: int) -> Dict[int, int]:
    """Allocate ``total`` rows across classes in proportion to ``counts``.

    Each class gets floor(n_c * total / N); rows still missing go to the
    classes with the largest fractional parts (lower label first on ties).
    Integer arithmetic keeps the fractions exact.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    alloc = {c: (k * total) // n for c, k in counts.items()}
    short = total - sum(alloc.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * total) % n), c))
    for c in order[:short]:
        alloc[c] += 1
    return alloc


def split_quotas(counts: Dict[int, int], holdout_fraction=(3, 10)) -> Dict[str, Dict[int, int]]:
    """Per split and class, the exact row counts of the two-cut 70/15/15 split.

    Holdout H = ceil(3N/10); train takes the proportional share of N - H.
    The holdout is then halved: test takes ceil(H/2) rows, validation the rest,
    with validation's class counts proportional to the holdout's.
    """
    num, den = holdout_fraction
    n = sum(counts.values())
    holdout = -(-num * n // den)
    train = largest_remainder(counts, n - holdout)
    held = {c: counts[c] - train[c] for c in counts}
    test_rows = -(-holdout // 2)
    validation = largest_remainder(held, holdout - test_rows)
    test = {c: held[c] - validation[c] for c in counts}
    return {"train": train, "validation": validation, "test": test, "holdout": held}


def _rank_in_class(df: DataFrame, target: str, seed: int, purpose: str, largest_class: int, rank_col: str) -> DataFrame:
    h = hash_order(seed, purpose, ROW_ID)
    digits = prefix_digits(largest_class)
    d = df.withColumn("_h", h)
    return ranked(d, [target], hash_bucket(F.col("_h"), digits), [F.col("_h"), F.col(ROW_ID)], rank_col).drop("_h")


def _quota_col(target: str, quota: Dict[int, int]):
    expr = F.lit(0)
    for c, q in quota.items():
        expr = F.when(F.col(target) == c, F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, target: str = TARGET, seed: int = 42) -> DataFrame:
    """Add ``split`` (train / validation / test) with exact per-class counts.

    The first ``holdout_c`` rows of each class in hash order form the holdout;
    within the holdout a second, independent hash order picks validation rows.
    """
    counts = class_counts(df, target)
    if not counts:
        return df.withColumn("split", F.lit(None).cast("string"))
    q = split_quotas(counts)
    big = max(counts.values())
    first = _rank_in_class(df, target, seed, "holdout", big, "_r1")
    first = first.withColumn("_held", F.col("_r1") <= _quota_col(target, q["holdout"]))
    train = first.where(~F.col("_held")).withColumn("split", F.lit("train"))
    held = first.where(F.col("_held"))
    second = _rank_in_class(held, target, seed, "validation", max(q["holdout"].values()), "_r2")
    second = second.withColumn(
        "split", F.when(F.col("_r2") <= _quota_col(target, q["validation"]), "validation").otherwise("test")
    ).drop("_r2")
    return train.unionByName(second).drop("_r1", "_held")


def split_distribution(split: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows, share, class counts and positive rate per split (all three present)."""
    g = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(target) == 0).alias("normal_transactions"),
        F.count_if(F.col(target) == 1).alias("laundering_transactions"),
    )
    names = literal_table(split.sparkSession, "split", SPLITS)
    g = names.join(g, "split", "left").fillna(0, ["rows", "normal_transactions", "laundering_transactions"])
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy())
    return g.select(
        "split", F.col("rows").cast("bigint").alias("rows"),
        F.round(F.when(total > 0, 100.0 * F.col("rows") / total).otherwise(0.0), 4).alias("share_of_dataset_percent"),
        F.col("normal_transactions").cast("bigint").alias("normal_transactions"),
        F.col("laundering_transactions").cast("bigint").alias("laundering_transactions"),
        F.round(F.when(F.col("rows") > 0, 100.0 * F.col("laundering_transactions") / F.col("rows")).otherwise(0.0), 6).alias("positive_rate_percent"),
    )


def split_integrity(original: DataFrame, split: DataFrame, target: str = TARGET) -> DataFrame:
    """Totals, pairwise overlaps, positives per split and largest rate deviation; any overlap fails the job.

    Overlaps are counted by grouping split membership per ``row_id`` (one
    shuffle), equivalent to intersecting the id sets pairwise.
    """
    member = split.groupBy(ROW_ID).agg(
        *[F.max(F.when(F.col("split") == s, 1).otherwise(0)).alias(f"_{s}") for s in SPLITS]
    )
    overlaps = member.agg(
        F.count_if((F.col("_train") == 1) & (F.col("_validation") == 1)).alias("train_val_overlap"),
        F.count_if((F.col("_train") == 1) & (F.col("_test") == 1)).alias("train_test_overlap"),
        F.count_if((F.col("_validation") == 1) & (F.col("_test") == 1)).alias("val_test_overlap"),
    )
    orig = original.agg(
        F.count(F.lit(1)).alias("total_rows_original"),
        F.count_if(F.col(target) == 1).alias("_pos_all"),
    )
    per = split.agg(
        F.count(F.lit(1)).alias("total_rows_recombined"),
        *[F.count_if(F.col("split") == s).alias(f"_n_{s}") for s in SPLITS],
        *[F.count_if((F.col("split") == s) & (F.col(target) == 1)).alias(f"_p_{s}") for s in SPLITS],
    )
    # Three one-row aggregates side by side: a join of single-row tables.
    one = F.lit(1)
    j = per.withColumn("_k", one).join(orig.withColumn("_k", one), "_k").join(overlaps.withColumn("_k", one), "_k")
    rate_all = F.when(F.col("total_rows_original") > 0, 100.0 * F.col("_pos_all") / F.col("total_rows_original"))
    devs = [F.abs(F.when(F.col(f"_n_{s}") > 0, 100.0 * F.col(f"_p_{s}") / F.col(f"_n_{s}")) - rate_all) for s in SPLITS]
    return j.select(
        "total_rows_recombined", "total_rows_original",
        (F.col("total_rows_recombined") == F.col("total_rows_original")).alias("row_count_matches"),
        "train_val_overlap", "train_test_overlap", "val_test_overlap",
        F.when(F.col("train_val_overlap") + F.col("train_test_overlap") + F.col("val_test_overlap") == 0, F.lit(True))
        .otherwise(F.raise_error(F.lit("rows of payments are in more than one split")).cast("boolean")).alias("no_overlap_confirmed"),
        F.least(*[F.col(f"_p_{s}") > 0 for s in SPLITS]).alias("all_splits_contain_positives"),
        F.round(F.greatest(*devs), 6).alias("max_positive_rate_deviation_pp"),
    )


def sample_keep_positives(df: DataFrame, n: int, seed: int = 42, target: str = TARGET, purpose: str = "sample") -> DataFrame:
    """All positives plus min(max(n - pos, 1), neg) negatives drawn without replacement.

    Negatives are the first ones in seeded hash order, so the draw ignores
    partitioning.
    """
    counts = class_counts(df, target)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    take = min(max(n - pos, 1), neg)
    positives = df.where(F.col(target) == 1)
    negatives = df.where(F.col(target) == 0)
    if take >= neg:
        return positives.unionByName(negatives)
    r = _rank_in_class(negatives, target, seed, purpose, neg, "_r")
    return positives.unionByName(r.where(F.col("_r") <= take).drop("_r"))


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 42, target: str = TARGET) -> DataFrame:
    """Add ``fold`` in 0..k-1; per class the fold sizes differ by at most one."""
    counts = class_counts(df, target)
    big = max(counts.values()) if counts else 0
    r = _rank_in_class(df, target, seed, "fold", big, "_r")
    return r.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_r")
