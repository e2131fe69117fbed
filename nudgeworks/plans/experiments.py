"""Queries that roll out and evaluate the nudge experiments."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs.experiments import evaluate_experiments, roll_out_nudges
from nudgeworks.operators import attribution, experiments, rollout
from nudgeworks.operators.segments import canonical_segmentation
from nudgeworks.session import create_scratch_folder
from nudgeworks.sources.tables import load, table_path


def nudge_rollout(
    spark: SparkSession, data_dir: str, seed: int = rollout.SEED
) -> DataFrame:
    """Assign an experiment, arm and nudge to each eligible new session, and log the exposures."""
    segmentation = canonical_segmentation(load(spark, data_dir, "training_sessions"))
    features_path, experiments_path = (
        table_path(data_dir, name) for name in ("stored_features", "experiments")
    )
    exposures_path = f"{create_scratch_folder(spark, 'nudge-rollout')}/exposures"
    return roll_out_nudges(
        spark,
        features_path,
        segmentation,
        data_dir,
        experiments_path,
        exposures_path,
        seed,
    )


def ab_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, conversions and conversion rate for both arms of each experiment."""
    assignments = experiments.build_assignments(load(spark, data_dir, "exposures"))
    return experiments.with_rates(experiments.build_contingency_table(assignments))


def ab_test(
    spark: SparkSession, data_dir: str, alpha: float = experiments.ALPHA
) -> DataFrame:
    """Test whether each experiment's nudge significantly changed the conversion rate."""
    return evaluate_experiments(spark, table_path(data_dir, "exposures"), alpha)


def ab_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each experiment's significance test per segment."""
    return experiments.ab_test_by_segment(load(spark, data_dir, "exposures"))


def ab_test_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's cumulative counts and test results by day."""
    return experiments.ab_test_by_day(load(spark, data_dir, "exposures"))


def ab_return_on_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's incremental revenue and ROI from actual purchases."""
    tables = (
        load(spark, data_dir, name)
        for name in ("exposures", "shop_events", "experiments")
    )
    return attribution.compute_nudge_roi(*tables)


def ab_assignment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for invalid exposures, arm crossover and sample ratio mismatch."""
    tables = (load(spark, data_dir, name) for name in ("exposures", "experiments"))
    return experiments.assignment_health(*tables)


def nudge_mapping_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's best-performing nudge with the currently prescribed one."""
    tables = (load(spark, data_dir, name) for name in ("exposures", "experiments"))
    return experiments.nudge_mapping_review(*tables)
