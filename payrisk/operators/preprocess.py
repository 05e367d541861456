"""Fitted preprocessing statistics and the encoded model input.

All statistics are fitted on training rows only. Medians are exact
(interpolated between the two middle values); MLlib's ``Imputer`` uses an
approximate, non-interpolated median. Standardising divides by the population
standard deviation (``StandardScaler`` uses the sample one). Levels of the
nominal features are coded in code-point order.

Fitted values are small (one number per feature, one code per level) and are
brought to the driver as parameters; applying them is a pure projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from typing import Dict, List, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if, rows_of
from payrisk.functions.selection import percentiles
from payrisk.roles import CATEGORICAL, NUMERIC_FEATURES, TARGET


def fit_medians(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> Dict[str, float]:
    """Each feature's exact interpolated median over non-null values; None without any."""
    found = percentiles(df, {c: F.col(c) for c in features}, [0.5])
    return {c: found.get((c, None), [None])[0] for c in features}


def median_table(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per feature with its median."""
    return df.sparkSession.createDataFrame(list(fit_medians(df, features).items()), "feature string, median double")


def impute(df: DataFrame, medians: Dict[str, float]) -> DataFrame:
    """Fill numeric gaps with the fitted medians (a projection)."""
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in medians.items()
    })


def scaling_table(df: DataFrame, medians: Dict[str, float], features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Mean, population std and scale (std, or 1 when std is 0) after imputation."""
    d = impute(df.select(*features), {c: medians[c] for c in features})
    wide = d.agg(*[x for i, c in enumerate(features) for x in (F.avg(c).alias(f"_a{i}"), F.stddev_pop(c).alias(f"_s{i}"))])
    rows = rows_of(
        ["feature", "mean", "std", "scale"],
        [(F.lit(c), F.col(f"_a{i}"), F.col(f"_s{i}"),
          F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))) for i, c in enumerate(features)],
    )
    return wide.select(F.inline(rows))


def code_table(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Integer codes per (column, level) in ascending code-point order.

    Distinct levels are found with an aggregate; the ranking window runs on
    the small table of levels only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
    levels = df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


@dataclass
class Encoding:
    """Fitted encoding: medians for numerics and level vocabularies for nominals."""

    medians: Dict[str, float]
    levels: Dict[str, List[str]]
    numeric: Sequence[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    nominal: Sequence[str] = field(default_factory=lambda: list(CATEGORICAL))

    def slot_names(self) -> List[str]:
        names = list(self.numeric)
        for c in self.nominal:
            names += [f"{c}_{v}" for v in self.levels.get(c, [])]
        return names

    def slot_groups(self) -> List[str]:
        groups = list(self.numeric)
        for c in self.nominal:
            groups += [c] * len(self.levels.get(c, []))
        return groups

    def vector(self) -> Column:
        """The model input as ``array<double>``: imputed numerics, then one-hot levels.

        A missing or unseen level gives all zeros; no level is dropped.
        """
        parts = [F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double")) for c in self.numeric]
        for c in self.nominal:
            parts += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.levels.get(c, [])]
        return F.array(*parts)


def fit_encoding(train: DataFrame, numeric=NUMERIC_FEATURES, nominal=CATEGORICAL) -> Encoding:
    medians = fit_medians(train, numeric)
    codes = code_table(train, nominal).collect()
    levels: Dict[str, List[str]] = {c: [] for c in nominal}
    for r in sorted(codes, key=lambda r: (r["column_name"], r["code"])):
        levels[r["column_name"]].append(r["level"])
    return Encoding(medians, levels, list(numeric), list(nominal))


def lineage_table(spark, enc: Encoding) -> DataFrame:
    """Index, encoded name and source feature of every slot."""
    rows = [(i, n, g) for i, (n, g) in enumerate(zip(enc.slot_names(), enc.slot_groups()))]
    return spark.createDataFrame(rows, "index int, encoded_feature string, feature_group string")


def target_positives(negatives: Column, ratio: float) -> Column:
    """floor(negatives * ratio), exact: the ratio is taken as a fraction and
    the product computed in decimal arithmetic."""
    fr = Fraction(ratio).limit_denominator(1_000_000)
    exact = negatives.cast("decimal(30,0)") * F.lit(fr.numerator) / F.lit(fr.denominator)
    return F.floor(exact).cast("bigint")


def synthetic_target(negatives: int, ratio: float) -> int:
    """The same floor on the driver, for plain integers."""
    fr = Fraction(ratio).limit_denominator(1_000_000)
    return (negatives * fr.numerator) // fr.denominator


def class_weight_table(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Balanced weight N / (2 n_c) and the positive-class weight neg / max(pos, 1)."""
    agg = train.agg(count_if(F.col(target) == 0).alias("n0"), count_if(F.col(target) == 1).alias("n1"))
    n = F.col("n0") + F.col("n1")
    rows = rows_of(
        ["label", "rows", "balanced_weight", "scale_pos_weight"],
        [
            (F.lit(0), F.col("n0"), F.when(F.col("n0") > 0, n / (2.0 * F.col("n0"))),
             F.when(F.col("n0") > 0, F.lit(1.0))),
            (F.lit(1), F.col("n1"), F.when(F.col("n1") > 0, n / (2.0 * F.col("n1"))),
             F.when(F.col("n1") > 0, F.col("n0") / F.greatest(F.col("n1"), F.lit(1)).cast("double"))),
        ],
    )
    return agg.select(F.inline(rows))


def imbalance_plan(train: DataFrame, target: str = TARGET, ratio: float = 0.05,
                   tuning_rows: int = 250_000, folds: int = 3, settings: int = 6) -> DataFrame:
    """Training class counts, positive weight, SMOTENC target and tuning sample size."""
    agg = train.agg(count_if(F.col(target) == 0).alias("neg"), count_if(F.col(target) == 1).alias("pos"))
    neg, pos = F.col("neg"), F.col("pos")
    after = target_positives(neg, ratio)
    take = F.least(F.greatest(F.lit(tuning_rows) - pos, F.lit(1)), neg)
    return agg.select(
        neg.alias("train_negatives"), pos.alias("train_positives"),
        (neg / F.greatest(pos, F.lit(1)).cast("double")).alias("positive_class_weight"),
        F.lit(ratio).alias("smotenc_sampling_ratio"),
        after.alias("positives_after_smotenc"),
        F.greatest(after - pos, F.lit(0)).cast("bigint").alias("synthetic_rows_needed"),
        (pos + take).cast("bigint").alias("tuning_sample_rows"),
        F.lit(folds).alias("cv_folds"), F.lit(settings).alias("search_settings"),
    )
