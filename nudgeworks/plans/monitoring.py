"""Queries that monitor served models, feature drift and traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks.functions.times import week_start
from nudgeworks.operators import calibration, drift, evaluation, sketches
from nudgeworks.operators.requests import get_scorable_requests
from nudgeworks.operators.screening import filter_complete_rows
from nudgeworks.schemas import FEATURES
from nudgeworks.session import create_scratch_folder
from nudgeworks.sources.tables import load, write_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each served model."""
    return evaluation.roc_auc(_load_labelled_predictions(spark, data_dir), ["run_id"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly ROC AUC for each served model from binned scores."""
    predictions = _load_labelled_predictions(spark, data_dir).withColumn(
        "week_start", week_start(F.col("served_at"))
    )
    return evaluation.binned_roc_auc(predictions, ["run_id", "week_start"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, accuracy and log loss per served model, overall and by segment."""
    return evaluation.metrics_by_segment(_load_labelled_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of nudged buyers, precision and recall at each nudge threshold."""
    return evaluation.threshold_sweep(_load_labelled_predictions(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed purchase rates by score decile."""
    return calibration.calibration_report(_load_labelled_predictions(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration for each model, then apply it to the predictions."""
    predictions = _load_labelled_predictions(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'recalibration')}/corrections"
    calibration_steps = write_table(calibration.fit_calibration(predictions), path)
    calibrated = calibration.apply_calibration(predictions, calibration_steps)
    return calibrated.select("prediction_id", "run_id", "calibrated_probability")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of features."""
    return drift.feature_correlations(load(spark, data_dir, "training_sessions"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift (PSI) between the training sessions and new sessions."""
    new_sessions = filter_complete_rows(load(spark, data_dir, "stored_features"))
    return drift.feature_drift(load(spark, data_dir, "training_sessions"), new_sessions)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between requests and the training sessions for each model input."""
    requests = get_scorable_requests(load(spark, data_dir, "score_requests"))
    return drift.request_drift(requests, load(spark, data_dir, "training_sessions"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the numeric features."""
    numeric_features = [name for name in FEATURES if name != "is_weekend"]
    return sketches.approx_quantiles(
        load(spark, data_dir, "stored_features"), numeric_features
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day, and distinct users over the trailing week."""
    return sketches.approx_reach(load(spark, data_dir, "shop_events"))


def heavy_users_and_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users and sessions whose event counts suggest crawler traffic."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "shop_events"))


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_labelled_predictions(load(spark, data_dir, "prediction_log"))
