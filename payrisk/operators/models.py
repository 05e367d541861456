"""Candidate models: fitted feature preparation plus an MLlib classifier.

The fitted preparation (median imputation, optional standardising, one-hot
levels) is written as two ``SQLTransformer`` statements and a
``VectorAssembler``, so a fitted model is a ``PipelineModel`` of JVM stages:
it persists with MLlib's own format and scores with no Python in the path.

Learners map onto MLlib's distributed estimators: L2 logistic regression
(L-BFGS) and random forest. Gradient-boosted trees are MLlib models too, fitted
by ``payrisk.operators.boosting``. Class weighting uses a
weight column; the SMOTENC strategy adds synthetic training positives instead
(see ``payrisk.operators.smote``) and trains unweighted. Resampling happens
only while fitting, never at scoring.
"""

from __future__ import annotations

import json
import math
import time
from dataclasses import dataclass
from typing import Dict, List, Optional

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import count_if
from payrisk.operators.boosting import fit_boosted
from payrisk.operators.preprocess import Encoding, fit_encoding
from payrisk.roles import CATEGORICAL, NUMERIC_FEATURES, TARGET

ALGORITHMS = ("logistic", "forest", "boosted")
STRATEGIES = ("class_weight", "smotenc")
# Names used by frozen decisions and delivered scores, mapped to (algorithm, strategy).
MODEL_NAMES = {
    "logit_weighted": ("logistic", "class_weight"),
    "logit_resampled": ("logistic", "smotenc"),
    "forest_weighted": ("forest", "class_weight"),
    "forest_resampled": ("forest", "smotenc"),
    "boost_weighted": ("boosted", "class_weight"),
    "boost_resampled": ("boosted", "smotenc"),
}
# Decision model names of tree ensembles (explained with TreeSHAP).
ML_TREE_PREFIXES = ("forest", "boost")
MAX_DEPTH = 30  # MLlib's deepest tree; stands in for "unlimited" depth.
# Rows per partition for fitting: iterative learners launch jobs per iteration,
# so partitions are sized by data volume (at most about 200 MB of encoded rows each),
# not by the shuffle width of the plan that produced them. Every core gets a
# partition as soon as it has enough rows to outweigh the start of a task.
FIT_ROWS_PER_PARTITION = 500_000
FIT_ROWS_PER_CORE = 50_000


def sized_for_fit(df: DataFrame, rows: int) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(rows / (FIT_ROWS_PER_PARTITION * cores))
    parts = min(math.ceil(rows / FIT_ROWS_PER_CORE), waves * cores)
    return df.repartition(parts) if parts > 1 else df.coalesce(1)


def _lit(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class FeaturePrep:
    """Fitted preparation: medians, optional standardising, level vocabularies."""

    encoding: Encoding
    means: Optional[Dict[str, float]] = None
    scales: Optional[Dict[str, float]] = None

    @property
    def numeric(self) -> List[str]:
        return list(self.encoding.numeric)

    def numeric_cols(self) -> List[str]:
        return [f"n_{i}" for i in range(len(self.numeric))]

    def onehot_cols(self) -> List[str]:
        k = sum(len(self.encoding.levels.get(c, [])) for c in self.encoding.nominal)
        return [f"o_{j}" for j in range(k)]

    def numeric_sql(self) -> str:
        parts = []
        for i, c in enumerate(self.numeric):
            med = self.encoding.medians.get(c)
            expr = f"coalesce(CAST(`{c}` AS DOUBLE), {_lit(med if med is not None else 0.0)})"
            if self.means is not None:
                expr = f"(({expr}) - {_lit(self.means[c])}) / {_lit(self.scales[c])}"
            parts.append(f"{expr} AS n_{i}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def onehot_sql(self) -> str:
        parts, j = [], 0
        for c in self.encoding.nominal:
            for v in self.encoding.levels.get(c, []):
                parts.append(f"CASE WHEN `{c}` = {_str(v)} THEN 1.0 ELSE 0.0 END AS o_{j}")
                j += 1
        return "SELECT *" + ("".join(", " + p for p in parts)) + " FROM __THIS__"

    def stages(self):
        return [
            SQLTransformer(statement=self.numeric_sql()),
            SQLTransformer(statement=self.onehot_sql()),
            VectorAssembler(inputCols=self.numeric_cols() + self.onehot_cols(), outputCol="features"),
        ]

    def slot_names(self) -> List[str]:
        return self.encoding.slot_names()

    def slot_groups(self) -> List[str]:
        return self.encoding.slot_groups()


def fit_prep(train: DataFrame, scale: bool) -> FeaturePrep:
    from payrisk.operators.cleaning import assert_no_leakage

    # The model input is built from these columns only; none may leak the label.
    assert_no_leakage(list(NUMERIC_FEATURES) + list(CATEGORICAL))
    enc = fit_encoding(train, NUMERIC_FEATURES, CATEGORICAL)
    if not scale:
        return FeaturePrep(enc)
    d = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(enc.medians[c] if enc.medians[c] is not None else 0.0)).alias(c) for c in enc.numeric])
    row = d.agg(*[x for c in enc.numeric for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    means = {c: float(row[f"m_{c}"] or 0.0) for c in enc.numeric}
    scales = {c: (float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0) for c in enc.numeric}
    return FeaturePrep(enc, means, scales)


def make_estimator(algorithm: str, params: dict, seed: int, weight_sum: Optional[float], weighted: bool):
    """The MLlib estimator for a setting of the search space."""
    common = dict(featuresCol="features", labelCol=TARGET)
    if weighted:
        common["weightCol"] = "w"
    if algorithm == "logistic":
        c = float(params.get("C", 1.0))
        reg = 1.0 / (c * max(weight_sum or 1.0, 1e-12))
        # Up to 3,000 L-BFGS iterations with a 1e-4 tolerance, as in the usual
        # single-machine solver; MLlib's 1e-6 default iterates far longer.
        return LogisticRegression(maxIter=3000, tol=1e-4, regParam=reg, elasticNetParam=0.0,
                                  standardization=False, **common)
    if algorithm == "forest":
        depth = params.get("max_depth")
        return RandomForestClassifier(
            numTrees=int(params.get("n_estimators", 100)),
            maxDepth=int(depth) if depth is not None else MAX_DEPTH,
            minInstancesPerNode=int(params.get("min_samples_leaf", 1)),
            featureSubsetStrategy=str(params.get("max_features", "sqrt")),
            maxBins=64, seed=seed, **common,
        )
    if algorithm == "boosted":
        col = float(params.get("colsample_bytree", 1.0))
        return GBTClassifier(
            maxIter=int(params.get("n_estimators", 150)), maxDepth=int(params.get("max_depth", 4)),
            stepSize=float(params.get("learning_rate", 0.1)), subsamplingRate=float(params.get("subsample", 1.0)),
            featureSubsetStrategy="all" if col >= 1.0 else repr(col), maxBins=64, seed=seed, **common,
        )
    raise ValueError(f"unknown algorithm {algorithm}")


def with_weights(train: DataFrame, target: str = TARGET):
    """Add weight column ``w``: balanced class weights.

    Returns the weighted frame and the weight total (from one small aggregate).
    """
    row = train.agg(count_if(F.col(target) == 0).alias("n0"), count_if(F.col(target) == 1).alias("n1")).first()
    n0, n1 = int(row["n0"]), int(row["n1"])
    n = n0 + n1
    w0, w1 = (n / (2.0 * n0) if n0 else 0.0), (n / (2.0 * n1) if n1 else 0.0)
    w = F.when(F.col(target) == 1, F.lit(w1)).otherwise(F.lit(w0))
    return train.withColumn("w", w), n0 * w0 + n1 * w1, n


@dataclass
class FittedCandidate:
    model: PipelineModel
    prep: FeaturePrep
    algorithm: str
    strategy: str
    params: dict
    seconds: float


@dataclass
class TrainingInput:
    """Encoded training rows (features, target) and what encodes further rows alike."""

    rows: DataFrame
    prep: FeaturePrep
    stages: list
    strategy: str


def needs_scaling(algorithm: str, strategy: str) -> bool:
    return strategy == "smotenc" or algorithm == "logistic"


def prepare_training(train: DataFrame, strategy: str, scale: bool, seed: int = 42,
                     smote_ratio: float = 0.05, k: int = 5) -> TrainingInput:
    """Fit preparation on ``train`` (engineered rows with the target), resample and encode.

    Nothing here depends on a learner's setting, so a search prepares each fold once.
    """
    prep = fit_prep(train, scale)
    num_sql, oh_sql, assembler = prep.stages()
    rows = num_sql.transform(train)
    if strategy == "smotenc":
        from payrisk.operators.smote import smote_nc

        # The row identity drives SMOTENC's seeded draws, so it stays until resampling is done.
        prepared = rows.select("row_id", *prep.numeric_cols(), *CATEGORICAL, TARGET)
        synthetic = smote_nc(prepared, prep.numeric_cols(), list(CATEGORICAL), ratio=smote_ratio, k=k, seed=seed)
        rows = prepared.drop("row_id").unionByName(synthetic.withColumn(TARGET, F.lit(1)))
    elif strategy != "class_weight":
        raise ValueError(f"unknown strategy {strategy}")
    encoded = assembler.transform(oh_sql.transform(rows)).select("features", TARGET)
    return TrainingInput(encoded, prep, [num_sql, oh_sql, assembler], strategy)


def fit_prepared(data: TrainingInput, algorithm: str, params: dict, seed: int = 42) -> PipelineModel:
    """Fit one classifier; the model encodes raw rows itself. Reads ``data.rows`` twice, so cache them."""
    weighted = data.strategy == "class_weight"
    if algorithm == "boosted":
        counts = data.rows.agg(count_if(F.col(TARGET) == 0).alias("n0"), count_if(F.col(TARGET) == 1).alias("n1")).first()
        n0, n1 = int(counts["n0"]), int(counts["n1"])
        est = make_estimator(algorithm, params, seed, None, weighted=False)
        levels = [len(data.prep.encoding.levels.get(c, [])) for c in data.prep.encoding.nominal]
        rows = sized_for_fit(data.rows, n0 + n1)
        return PipelineModel(stages=[*data.stages, fit_boosted(rows, est, levels, n0 / max(n1, 1) if weighted else 1.0)])
    if weighted:
        rows, total, n = with_weights(data.rows)
    else:
        rows, n = data.rows, data.rows.count()
        total = float(n)
    est = make_estimator(algorithm, params, seed, total, weighted=weighted)
    return PipelineModel(stages=[*data.stages, est.fit(sized_for_fit(rows, n))])


def fit_candidate(train: DataFrame, algorithm: str, strategy: str, params: dict, seed: int = 42,
                  smote_ratio: float = 0.05, k: int = 5) -> FittedCandidate:
    """Fit preparation and classifier on ``train`` (engineered rows with the target)."""
    start = time.time()
    data = prepare_training(train, strategy, needs_scaling(algorithm, strategy), seed, smote_ratio, k)
    data.rows.persist()
    try:
        model = fit_prepared(data, algorithm, params, seed)
    finally:
        data.rows.unpersist()
    return FittedCandidate(model, data.prep, algorithm, strategy, params, time.time() - start)


def score(model: PipelineModel, df: DataFrame, keep=("row_id", TARGET)) -> DataFrame:
    """Positive-class probability as ``risk_score`` (no resampling at scoring)."""
    out = model.transform(df)
    cols = [c for c in keep if c in df.columns]
    return out.select(*cols, vector_to_array("probability")[1].alias("risk_score"))


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
