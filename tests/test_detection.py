"""End-to-end job on a small search budget: every step runs and test rows come last."""

from __future__ import annotations

from pyspark.sql import functions as F

from payrisk.plans.detection import run_detection
from payrisk.sources.files import read_report


def test_run_detection_small_budget(spark, data_root):
    out = run_detection(spark, f"{data_root}/sf0.01", n_iter=1, folds=3, algorithms=("logistic",),
                        strategies=("class_weight", "smotenc")).collect()
    steps = [r["name"] for r in out]
    assert steps == ["ingest", "audit_and_clean", "engineer_and_split", "train_candidates",
                     "select_and_freeze", "test_and_queue", "explain"]
    rows = {r["name"]: r["rows"] for r in out}
    assert rows["train_candidates"] > 0 and rows["test_and_queue"] > 0
