"""The end-to-end detection job: raw deliveries to frozen model, test results and alerts.

Steps, each a Spark job over the previous step's written table:

1. ingest verified landing deliveries into payments (upsert by row_id);
2. audit the payments (profile, leakage evidence) and clean them;
3. engineer features and split exactly 70/15/15, written partitioned by split;
4. tune and fit the candidates on train, score validation;
5. choose each candidate's F1-best threshold on validation, rank, freeze the
   winner as a bundle (model, threshold, parameters, seed);
6. score test with the bundle, report metrics and the reviewer queue;
7. explain the frozen model: built-in, permutation and SHAP importance, their
   agreement, and the top contributions of selected test cases.

Test rows are read only after the model is frozen, in steps 6 and 7. Intermediate tables go to the shared
checkpoint folder, which also cuts the lineage between steps.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cleaning as C
from payrisk.operators import engineering as E
from payrisk.operators import metrics as M
from payrisk.operators import models as ML
from payrisk.operators import profile as P
from payrisk.operators import splitting as S
from payrisk.operators.scoring import label_outcomes, risk_band
from payrisk.operators.tuning import best_setting, draw_settings, search_many
from payrisk.plans.explanation import write_explanations
from payrisk.plans.preparation import SEED
from payrisk.roles import MODEL_INPUTS, ROW_ID, TARGET
from payrisk.session import data_key, work_dir
from payrisk.sources import landing as L
from payrisk.sources.bundle import Bundle, save_bundle
from payrisk.sources.files import read_stage, write_report, write_stage
from payrisk.sources.tables import read_checksums, read_feed_files, read_table


def run_detection(spark: SparkSession, data_dir: str, n_iter: int = 6, folds: int = 3,
                  algorithms=ML.ALGORITHMS, strategies=ML.STRATEGIES) -> DataFrame:
    """Run the whole flow; returns one row per step with its output table and size."""
    out = work_dir(spark, "runs", data_key(data_dir))
    reports = f"{out}/reports"
    log = []

    def step(name, table, rows, started):
        log.append((len(log) + 1, name, table, int(rows), round(time.time() - started, 3)))

    t = time.time()
    feeds = read_feed_files(spark, data_dir)
    verified = L.verify_landing_files(feeds, read_checksums(spark, data_dir))
    recs = L.records(feeds)
    report = L.header_report(recs, verified)
    lines = L.checked_lines(recs, report)
    write_report(verified, reports, "landing_file_check")
    write_report(report.drop("header"), reports, "feed_schema_report")
    # Brought together once found; else the one task that writes them would read every delivery.
    write_report(L.quarantine(lines).repartition(1), reports, "feed_quarantine")
    payments = L.upsert(read_table(spark, data_dir, "payments"), L.latest_lines(L.typed_good_lines(lines)))
    write_stage(payments, f"{out}/payments")
    payments = read_stage(spark, f"{out}/payments")
    step("ingest", "payments", payments.count(), t)

    t = time.time()
    raw = payments.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if d == "double" else F.col(c)
                            for c, d in payments.dtypes])
    P.check_schema(raw)
    write_report(P.profile_columns(raw, [c for c in raw.columns if c != ROW_ID], exact=False), reports, "column_profile")
    write_report(P.class_balance(raw), reports, "class_balance")
    write_report(P.target_rate_by(raw, "laundering_typology"), reports, "target_rate_by_typology")
    write_report(P.label_crosstab(raw), reports, "isfraud_crosstab")
    write_report(C.cleaning_summary(raw), reports, "cleaning_summary")
    clean = C.clean_payments(raw)
    step("audit_and_clean", "cleaned", clean.count(), t)

    t = time.time()
    engineered = E.engineer_features(clean)
    split = S.stratified_split(engineered, TARGET, SEED)
    write_stage(split, f"{out}/splits", partition_by=["split"])
    split = read_stage(spark, f"{out}/splits")
    write_report(S.split_distribution(split.select(ROW_ID, TARGET, "split")), reports, "split_distribution")
    step("engineer_and_split", "splits", split.count(), t)

    train = split.where(F.col("split") == "train")
    validation = split.where(F.col("split") == "validation")
    t = time.time()
    sample = S.sample_keep_positives(train, 250_000, SEED, TARGET, purpose="tuning")
    folded = S.stratified_folds(sample, folds, SEED)
    specs = [(a, s) for a in algorithms for s in strategies]
    settings = {a: draw_settings(a, n_iter, SEED) for a in algorithms}
    searched = search_many(folded, specs, settings, folds, SEED)
    fitted = {}

    def refit(spec):
        algorithm, strategy = spec
        best = best_setting(searched[spec])
        return f"{algorithm}_{strategy}", ML.fit_candidate(train, algorithm, strategy, json.loads(best[1]), SEED)

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        for name, cand in pool.map(refit, specs):
            fitted[name] = cand
    val_scores = [ML.score(c.model, validation).withColumn("model_name", F.lit(n)) for n, c in fitted.items()]
    scores = val_scores[0]
    for v in val_scores[1:]:
        scores = scores.unionByName(v)
    write_stage(scores, f"{out}/validation_scores")
    scores = read_stage(spark, f"{out}/validation_scores").withColumnRenamed(TARGET, "y")
    step("train_candidates", "validation_scores", scores.count(), t)

    t = time.time()
    sweep = M.threshold_sweep(scores, ["model_name"])
    best = M.best_threshold(sweep, ["model_name"])
    ap = M.average_precision(scores, ["model_name"]).select("model_name", F.col("average_precision").alias("pr_auc"))
    ranked = best.join(ap, "model_name").withColumns({
        "rank_pr_auc": M.competition_rank("pr_auc"), "rank_f1": M.competition_rank("f1_score"),
        "rank_alerts": M.competition_rank("alerts", ascending=True),
    }).orderBy("rank_pr_auc", "rank_f1", "rank_alerts", "model_name")
    write_report(ranked, reports, "model_selection_ranking")
    winner = ranked.first()
    name, threshold = winner["model_name"], float(winner["threshold"])
    cand = fitted[name]
    decision = {
        "selected_model": name, "imbalance_strategy": cand.strategy, "selected_threshold": threshold,
        "tuned_hyperparameters": cand.params, "random_state": SEED, "selection_automatic": True,
    }
    bundle = f"{out}/bundle"
    save_bundle(spark, bundle, cand.model, decision, cand.prep.slot_names(), cand.prep.slot_groups())
    step("select_and_freeze", "bundle", 1, t)

    t = time.time()
    test = split.where(F.col("split") == "test")
    scored = label_outcomes(ML.score(cand.model, test, keep=(ROW_ID, TARGET, *MODEL_INPUTS)).withColumnRenamed(TARGET, "y"), threshold)
    scored = scored.withColumn("risk_band", risk_band(F.col("risk_score"), threshold))
    write_stage(scored, f"{out}/scored_test")
    scored = read_stage(spark, f"{out}/scored_test")
    write_report(M.evaluate(scored, [], threshold), reports, "final_test_metrics")
    queue = scored.where(F.col("risk_band") == "High").orderBy(F.col("risk_score").desc(), ROW_ID).limit(300)
    write_report(queue.select(ROW_ID, "risk_score", "risk_band", "outcome", *MODEL_INPUTS[:6]), reports, "alert_queue")
    step("test_and_queue", "scored_test", scored.count(), t)

    t = time.time()
    frozen = Bundle(cand.model, decision, cand.prep.slot_names(), cand.prep.slot_groups())
    step("explain", "method_agreement", write_explanations(spark, reports, bundle, name, frozen, train, validation, test, scored), t)

    return spark.createDataFrame(log, "step int, name string, output string, rows bigint, seconds double")
