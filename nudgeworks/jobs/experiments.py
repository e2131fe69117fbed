"""Jobs that roll out and evaluate nudge experiments."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from nudgeworks import schemas
from nudgeworks.errors import MissingInputError
from nudgeworks.functions.times import utc_now
from nudgeworks.operators.experiments import ALPHA, ab_test
from nudgeworks.operators.nudges import with_decision
from nudgeworks.operators.rollout import SEED, assign_arms
from nudgeworks.operators.screening import filter_complete_rows
from nudgeworks.operators.segments import Segmentation
from nudgeworks.session import materialize
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import read_as_stored, read_table


def roll_out_nudges(
    spark: SparkSession,
    feature_path: str,
    segmentation: Segmentation,
    runs_dir: str,
    experiments_path: str,
    exposures_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Score new sessions, assign nudge-eligible ones to an experiment arm, and log the exposures.

    Exposures are appended with a null `converted`. Sessions already in the log are not logged
    again, so the write is idempotent and an interrupted job can be rerun safely.
    """
    model = RunStore(spark, runs_dir).load().ensemble
    sessions = segmentation.label(
        filter_complete_rows(read_as_stored(spark, feature_path))
    )
    experiments = read_table(spark, experiments_path, schemas.EXPERIMENTS)
    assigned = materialize(
        assign_arms(with_decision(sessions, model), experiments, seed)
    )
    exposures = assigned.dropna(subset="experiment_id").withColumn(
        "exposed_at", utc_now()
    )
    with suppress(MissingInputError):
        logged = read_table(spark, exposures_path, schemas.EXPOSURES).select(
            "user_session"
        )
        exposures = exposures.join(logged.distinct(), "user_session", "left_anti")
    exposures.to(schemas.EXPOSURES).write.parquet(exposures_path, mode="append")
    return assigned


def evaluate_experiments(
    spark: SparkSession, exposures_path: str, alpha: float = ALPHA
) -> DataFrame:
    """Run an A/B test on conversion rate for each experiment in the exposure log."""
    return ab_test(read_table(spark, exposures_path, schemas.EXPOSURES), alpha)
