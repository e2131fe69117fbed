"""Queries that validate requests, apply saved models and choose nudges."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs import scoring
from nudgeworks.operators import evaluation, nudges, requests
from nudgeworks.operators.segments import canonical_segmentation
from nudgeworks.schemas import MODEL_INPUTS, PROBABILITY
from nudgeworks.session import create_scratch_folder
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import load, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's typed inputs, validation status and invalid field names."""
    scratch_dir = create_scratch_folder(spark, "validate-requests")
    requests_path = table_path(data_dir, "score_requests")
    validated = scoring.validate_requests(
        spark, requests_path, f"{scratch_dir}/accepted", f"{scratch_dir}/quarantine"
    )
    return validated.select("request_id", *MODEL_INPUTS, "accepted", "bad_fields")


def predict_propensity(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Predict each segmented session's purchase probability and class with a saved model."""
    model = RunStore(spark, data_dir).load(run_id).ensemble
    sessions = load(spark, data_dir, "training_sessions")
    scored = sessions.select("user_session", model.probability().alias(PROBABILITY))
    return scored.withColumn("prediction", evaluation.predicted_class())


def prescribe_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nudge rules to the logged probabilities."""
    decisions = nudges.with_nudges(
        evaluation.get_scored_predictions(load(spark, data_dir, "prediction_log"))
    )
    return decisions.select(
        "prediction_id", "predicted_abandonment", "prescriptive_nudge"
    )


def score_requests_batch(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Score each valid request with a saved model and assign a nudge."""
    scratch_dir = create_scratch_folder(spark, "score-requests")
    requests_path = table_path(data_dir, "score_requests")
    output_path = f"{scratch_dir}/answers"
    quarantine_path = f"{scratch_dir}/quarantine"
    return scoring.score_requests(
        spark, requests_path, data_dir, output_path, quarantine_path, run_id
    )


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment, a purchase probability and a nudge to each new session."""
    segmentation = canonical_segmentation(load(spark, data_dir, "training_sessions"))
    output_path = f"{create_scratch_folder(spark, 'score-sessions')}/scored"
    features_path = table_path(data_dir, "stored_features")
    return scoring.score_sessions(
        spark, features_path, segmentation, data_dir, output_path
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nudges assigned by the latest and previous models."""
    latest_run, previous_run = RunStore(spark, data_dir).load_newest(2)
    return nudges.compare_models(
        _load_valid_requests(spark, data_dir),
        previous_run.ensemble,
        latest_run.ensemble,
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each input's effect on the latest model's probabilities and decisions."""
    model = RunStore(spark, data_dir).load().ensemble
    return nudges.input_importance(_load_valid_requests(spark, data_dir), model)


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_scorable_requests(load(spark, data_dir, "score_requests"))
