"""Calibrated probabilities for the decision model's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.calibration import calibrate, fit_curve
from payrisk.plans.common import current_decision, scored
from payrisk.session import data_key, work_dir
from payrisk.sources.files import write_report


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores as probabilities, by a never-falling curve fitted on validation payments.

    Writes the curve (``calibration_curve``) for later scoring, and the test set's mean squared
    error against the label before and after (``calibration_error``).
    """
    model = current_decision(spark, data_dir).selected_model
    curve = fit_curve(scored(spark, data_dir, model=model, eval_set="validation"))
    test = calibrate(scored(spark, data_dir, model=model, eval_set="test").select("row_id", "risk_score", "y"), curve)
    reports = work_dir(spark, "reports", data_key(data_dir))
    write_report(spark.createDataFrame(curve, "risk_score double, calibrated double"), reports, "calibration_curve")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("y"), F.lit(2)))
    write_report(test.agg(error("risk_score").alias("before"), error("calibrated").alias("after")), reports, "calibration_error")
    return test.select("row_id", "risk_score", "calibrated")
