"""Feature engineering: eleven balance and amount features in one projection.

With a = amount, o = oldbalanceOrg and n = newbalanceOrig: balance change
o - n and its gap to the amount, three guarded ratios, two zero flags and four
clipped logarithms. Missing stays missing; any infinite or NaN result becomes
missing. The whole step is a narrow projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import clipped_log, count_if, finite_or_null, rows_of, safe_ratio, zero_flag
from payrisk.operators.cleaning import assert_no_leakage
from payrisk.roles import INTEGER_ENGINEERED, MODEL_INPUTS


def feature_columns(amount="amount", old="oldbalanceOrg", new="newbalanceOrig") -> dict:
    a, o, n = F.col(amount), F.col(old), F.col(new)
    change = o - n
    return {
        "balance_change_orig": change,
        "balance_change_minus_amount": change - a,
        "amount_to_oldbalance_ratio": safe_ratio(a, o),
        "amount_to_newbalance_ratio": safe_ratio(a, n),
        "balance_change_to_oldbalance_ratio": safe_ratio(change, o),
        "is_zero_oldbalanceOrg": zero_flag(o),
        "is_zero_newbalanceOrig": zero_flag(n),
        "log_amount": clipped_log(a),
        "log_oldbalanceOrg": clipped_log(o),
        "log_newbalanceOrig": clipped_log(n),
        "log_abs_balance_change": F.log1p(F.abs(change)),
    }


def engineer_features(clean: DataFrame) -> DataFrame:
    """Add the eleven engineered columns to the cleaned payments."""
    assert_no_leakage(clean.columns)
    cols = feature_columns()
    out = clean.withColumns({
        name: (expr if name in INTEGER_ENGINEERED else finite_or_null(expr.cast("double")))
        for name, expr in cols.items()
    })
    return out.withColumns({c: F.col(c).cast("int") for c in INTEGER_ENGINEERED})


def validate_features(engineered: DataFrame) -> DataFrame:
    """Missing and infinite counts for the 20 model inputs."""
    types = dict(engineered.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(MODEL_INPUTS):
        aggs.append(count_if(F.col(c).isNull()).alias(f"_m{i}"))
        if types[c] in ("double", "float"):
            aggs.append(count_if(F.abs(F.col(c)) == float("inf")).alias(f"_i{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_i{i}"))
    wide = engineered.agg(*aggs)
    rows = rows_of(
        ["feature", "missing_count", "missing_percent", "infinite_count"],
        [
            (F.lit(c), F.col(f"_m{i}"),
             F.round(F.when(F.col("_n") > 0, 100.0 * F.col(f"_m{i}") / F.col("_n")).otherwise(0.0), 6),
             F.col(f"_i{i}"))
            for i, c in enumerate(MODEL_INPUTS)
        ],
    )
    return wide.select(F.inline(rows))
