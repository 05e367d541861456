"""Training jobs: candidate fits, random search, SMOTENC, frozen bundles and scoring.

Fits use training rows of the exact split only; validation rows are scored,
never fitted on. Fitted models are written below the shared checkpoint folder
(``payrisk/models/<data folder key>/...``).
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import metrics as M
from payrisk.operators import models as ML
from payrisk.operators.smote import smote_nc
from payrisk.operators.splitting import stratified_folds
from payrisk.operators.tuning import best_setting, cross_validate, draw_settings, search_many
from typing import Optional

from payrisk.plans.common import Decision, current_decision
from payrisk.operators.preprocess import imbalance_plan
from payrisk.plans.preparation import SEED, engineered, majority_baseline_metrics, split_stage, tuning_sample_frame
from payrisk.roles import CATEGORICAL, TARGET
from payrisk.session import data_key, reports_dir, work_dir
from payrisk.sources.files import write_reports, write_stage
from payrisk.sources.bundle import Bundle, bundle_exists, load_bundle, save_bundle


def models_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return work_dir(spark, "models", data_key(data_dir), *parts)


def _splits(spark, data_dir):
    split = split_stage(spark, data_dir)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "validation"), split


def _validation_scores(fitted: ML.FittedCandidate, validation: DataFrame) -> DataFrame:
    s = ML.score(fitted.model, validation)
    return s.select("row_id", TARGET, "risk_score", (F.col("risk_score") >= 0.5).cast("int").alias("predicted_label"))


def _fit_and_score(spark, data_dir, algorithm, strategy, params) -> DataFrame:
    train, validation, _ = _splits(spark, data_dir)
    fitted = ML.fit_candidate(train, algorithm, strategy, params, SEED)
    fitted.model.write().overwrite().save(models_dir(spark, data_dir, f"{algorithm}_{strategy}"))
    return _validation_scores(fitted, validation)


def train_logistic_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression with balanced class weights, C = 1; validation scores."""
    return _fit_and_score(spark, data_dir, "logistic", "class_weight", {"C": 1.0})


FOREST_DEFAULT = {"n_estimators": 100, "max_depth": 20, "min_samples_leaf": 2, "max_features": "sqrt"}
BOOST_DEFAULT = {"n_estimators": 150, "max_depth": 4, "learning_rate": 0.1, "subsample": 0.8, "colsample_bytree": 0.8}


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest (100 trees, depth 20, 2 rows per leaf, sqrt features)."""
    return _fit_and_score(spark, data_dir, "forest", "class_weight", FOREST_DEFAULT)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with the positive-class weight (150 trees, depth 4)."""
    return _fit_and_score(spark, data_dir, "boosted", "class_weight", BOOST_DEFAULT)


def random_search(spark: SparkSession, data_dir: str, algorithm: str, strategy: str,
                  n_iter: int = 6, folds: int = 3) -> DataFrame:
    train = split_stage(spark, data_dir).where(F.col("split") == "train")
    folded = stratified_folds(tuning_sample_frame(spark, data_dir, train=train), folds, SEED)
    return cross_validate(folded, algorithm, strategy, draw_settings(algorithm, n_iter, SEED), folds, SEED)


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six seeded logistic settings (class weights) scored over three stratified folds."""
    return random_search(spark, data_dir, "logistic", "class_weight")


def train_candidate_models(spark: SparkSession, data_dir: str, n_iter: int = 6, folds: int = 3) -> DataFrame:
    """Tune, refit and validate all six candidates (three learners x two strategies).

    Every fold fit is one task of one job; the six refits on the full training split run side by
    side. Writes the imbalance plan, the search, each model with its validation scores, and
    the validation metrics with their ranks beside the majority baseline's.
    """
    train, validation, _ = _splits(spark, data_dir)
    sample = tuning_sample_frame(spark, data_dir, train=train)
    folded = stratified_folds(sample, folds, SEED)
    specs = [(a, s) for a in ML.ALGORITHMS for s in ML.STRATEGIES]
    settings = {a: draw_settings(a, n_iter, SEED) for a in ML.ALGORITHMS}
    started = time.time()
    searched = search_many(folded, specs, settings, folds, SEED)
    search_seconds = time.time() - started
    best = {spec: best_setting(rows) for spec, rows in searched.items()}

    def refit(spec):
        algorithm, strategy = spec
        t = time.time()
        fitted = ML.fit_candidate(train, algorithm, strategy, json.loads(best[spec][1]), SEED)
        name = f"{algorithm}_{strategy}"
        fitted.model.write().overwrite().save(models_dir(spark, data_dir, "candidates", name))
        scores = models_dir(spark, data_dir, "validation_scores", name)
        write_stage(ML.score(fitted.model, validation), scores)
        s = spark.read.parquet(scores).select(F.col(TARGET).alias("y"), "risk_score")
        ev = M.evaluate(s, [], 0.5).first()
        return (name, algorithm, strategy, best[spec][1], best[spec][-1], ev["pr_auc"], ev["f1_score"],
                search_seconds / len(specs) + time.time() - t)

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        rows = list(pool.map(refit, specs))
    result = spark.createDataFrame(
        rows,
        "model_name string, algorithm string, imbalance_strategy string, best_params string, "
        "cv_pr_auc double, pr_auc double, f1 double, fit_seconds double",
    )
    tried = [(f"{a}_{s}", r[0], r[1], r[-1], search_seconds) for (a, s), found in searched.items() for r in found]
    ranks = result.select("model_name", "pr_auc", "f1", M.competition_rank("pr_auc").alias("rank_pr_auc"), M.competition_rank("f1").alias("rank_f1"))
    write_reports(reports_dir(spark, data_dir), {
        "imbalance_plan": imbalance_plan(train),
        "search_results": spark.createDataFrame(tried, "model_name string, setting_id int, params string, mean_score double, search_seconds double"),
        "validation_ranks": ranks, "majority_baseline": majority_baseline_metrics(spark, data_dir)})
    return result


def smote_nc_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic training positives (imputed, standardised numerics; voted nominals)."""
    train = split_stage(spark, data_dir).where(F.col("split") == "train")
    prep = ML.fit_prep(train, scale=True)
    num_sql, _, _ = prep.stages()
    prepared = num_sql.transform(train).select("row_id", *prep.numeric_cols(), *CATEGORICAL, TARGET)
    syn = smote_nc(prepared, prep.numeric_cols(), list(CATEGORICAL), ratio=0.05, k=5, seed=SEED)
    return syn.select(F.array(*prep.numeric_cols()).alias("features"), *CATEGORICAL)


def decision_bundle(spark: SparkSession, data_dir: str, decision: Optional[Decision] = None) -> Bundle:
    """The bundle named by a decision (default: the one in force), fitted if absent.

    The decision records the model, strategy, tuned hyperparameters and seed;
    refitting them on the training split reproduces the frozen model.
    """
    d = decision or current_decision(spark, data_dir)
    path = models_dir(spark, data_dir, d.model_path)
    if not bundle_exists(spark, path):
        algorithm, strategy = ML.MODEL_NAMES[d.selected_model]
        params = json.loads(d.tuned_hyperparameters)
        train = split_stage(spark, data_dir, d.random_state).where(F.col("split") == "train")
        fitted = ML.fit_candidate(train, algorithm, strategy, params, d.random_state)
        decision = {
            "decision_id": d.decision_id, "selected_model": d.selected_model,
            "imbalance_strategy": d.imbalance_strategy, "selected_threshold": d.selected_threshold,
            "tuned_hyperparameters": params, "random_state": d.random_state,
        }
        save_bundle(spark, path, fitted.model, decision, fitted.prep.slot_names(), fitted.prep.slot_groups())
    return load_bundle(spark, path)


def bundle_path(spark: SparkSession, data_dir: str, decision: Decision) -> str:
    return models_dir(spark, data_dir, decision.model_path)


def frozen_model(spark: SparkSession, data_dir: str) -> tuple:
    """The model in force and its threshold; fails if the bundle belongs to another decision."""
    d = current_decision(spark, data_dir)
    b = decision_bundle(spark, data_dir)
    if b.decision["random_state"] != d.random_state or b.decision["selected_threshold"] != d.selected_threshold:
        raise ValueError("bundle does not match the decision in force")
    return b.model, float(b.decision["selected_threshold"])


def score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score engineered payments with the frozen bundle and flag alerts at its threshold."""
    model, t = frozen_model(spark, data_dir)
    s = ML.score(model, engineered(spark, data_dir), keep=("row_id",))
    return s.select("row_id", "risk_score", (F.col("risk_score") >= t).cast("int").alias("predicted_label"))
