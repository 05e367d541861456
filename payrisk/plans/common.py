"""Inputs shared by the evaluation and review jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.scoring import scored_rows
from payrisk.sources.tables import decision_in_force, read_decisions, read_model_scores, read_payments

KEYS = ["model_name", "eval_set"]


@dataclass(frozen=True)
class Decision:
    """The frozen model and threshold choice in force."""

    decision_id: int
    selected_model: str
    imbalance_strategy: str
    selected_threshold: float
    tuned_hyperparameters: str
    model_path: str
    random_state: int


def current_decision(spark: SparkSession, data_dir: str) -> Decision:
    """Read the latest decision: a one-row aggregate brought to the driver as parameters."""
    row = decision_in_force(read_decisions(spark, data_dir)).first()
    if row is None:
        raise ValueError("no model decision has been frozen")
    return Decision(
        int(row["decision_id"]), row["selected_model"], row["imbalance_strategy"],
        float(row["selected_threshold"]), row["tuned_hyperparameters"], row["model_path"],
        int(row["random_state"]),
    )


def scored(
    spark: SparkSession,
    data_dir: str,
    extra: Sequence[str] = (),
    model: Optional[str] = None,
    eval_set: Optional[str] = None,
) -> DataFrame:
    """Latest labelled scores; model and set filters are pushed to the Parquet scan."""
    ms = read_model_scores(spark, data_dir)
    if model is not None:
        ms = ms.where(F.col("model_name") == model)
    if eval_set is not None:
        ms = ms.where(F.col("eval_set") == eval_set)
    pay = read_payments(spark, data_dir, ["row_id", "isMoneyLaundering", *extra])
    return scored_rows(ms, pay, extra)


def latest_decision_of(spark: SparkSession, data_dir: str, prefixes) -> Decision:
    """The most recent decision whose model name starts with one of ``prefixes``."""
    d = read_decisions(spark, data_dir)
    cond = None
    for p in prefixes:
        c = F.col("selected_model").startswith(p)
        cond = c if cond is None else (cond | c)
    row = decision_in_force(d.where(cond)).first()
    if row is None:
        raise ValueError(f"no decision for models {prefixes}")
    return Decision(
        int(row["decision_id"]), row["selected_model"], row["imbalance_strategy"],
        float(row["selected_threshold"]), row["tuned_hyperparameters"], row["model_path"],
        int(row["random_state"]),
    )
