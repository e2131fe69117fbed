"""Batch scoring jobs for requests and sessions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators import requests
from nudgeworks.operators.nudges import DECISION, with_decision
from nudgeworks.operators.screening import filter_complete_rows
from nudgeworks.operators.segments import Segmentation
from nudgeworks.session import materialize, releasing_pins
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import read_as_stored, read_table, write_table

log = logging.getLogger(__name__)


def validate_requests(
    spark: SparkSession, input_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write parsed valid requests, quarantine the rest with their body, and return the union."""
    raw = read_table(spark, input_path, schemas.SCORE_REQUESTS)
    with releasing_pins():
        validated = materialize(requests.validate_requests(raw))
        accepted = write_table(requests.accepted_requests(validated), accepted_path)
        rejected = write_table(requests.rejected_requests(validated), quarantine_path)
    combined = accepted.withColumn("bad_fields", F.lit("")).unionByName(
        rejected.drop("body")
    )
    return combined.withColumn("accepted", F.col("bad_fields") == "")


def score_requests(
    spark: SparkSession,
    input_path: str,
    runs_dir: str,
    output_path: str,
    quarantine_path: str,
    run_id: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Score requests with the model from `run_id`, or the serving model for `experiment`.

    Rejected requests are quarantined and appear in the output without a prediction. Nothing is
    written if the model is missing.
    """
    model = RunStore(spark, runs_dir).load(run_id, experiment)
    raw = read_table(spark, input_path, schemas.SCORE_REQUESTS)
    log.info("Scoring %s with run %s", input_path, model.run_id)
    with releasing_pins():
        validated = materialize(requests.validate_requests(raw))
        scored = with_decision(validated, model.ensemble, only=F.col("accepted"))
        write_table(requests.rejected_requests(validated), quarantine_path)
        return write_table(
            scored.select("request_id", "accepted", *DECISION), output_path
        )


def score_sessions(
    spark: SparkSession,
    input_path: str,
    segmentation: Segmentation,
    runs_dir: str,
    output_path: str,
    run_id: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Assign a segment, a probability and a nudge to each complete row of a feature table."""
    model = RunStore(spark, runs_dir).load(run_id, experiment)
    features = read_as_stored(spark, input_path)
    scored = with_decision(
        segmentation.label(filter_complete_rows(features)), model.ensemble
    )
    stored = write_table(
        scored.select("user_session", schemas.CLUSTER, *DECISION), output_path
    )
    log.info(
        "%d incomplete sessions could not be scored", features.count() - stored.count()
    )
    return stored
