"""Queries that validate, scale and segment sessions, and evaluate the resulting segments."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs import segments as jobs
from nudgeworks.operators import clustering, segments
from nudgeworks.operators.scaling import fit_scaling, standardize
from nudgeworks.operators.screening import filter_complete_rows
from nudgeworks.schemas import CLUSTER, FEATURES
from nudgeworks.session import create_scratch_folder
from nudgeworks.sources.models import save_segmentation
from nudgeworks.sources.tables import load, table_path


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows that contain no null, NaN or infinite values."""
    return filter_complete_rows(load(spark, data_dir, "stored_features"))


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feature rows and report each feature's invalid value counts and range."""
    scratch_dir = create_scratch_folder(spark, "feature-screening")
    features_path = table_path(data_dir, "stored_features")
    return jobs.screen_features(
        spark, features_path, f"{scratch_dir}/kept", f"{scratch_dir}/quarantine"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the eight features of each complete session to z-scores."""
    complete_rows = drop_incomplete_rows(spark, data_dir)
    return standardize(complete_rows, fit_scaling(complete_rows, FEATURES)).select(
        "user_session", *FEATURES
    )


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete sessions into three segments with k-means."""
    output_path = f"{create_scratch_folder(spark, 'segment-sessions')}/segments"
    return jobs.segment_sessions(
        spark, table_path(data_dir, "stored_features"), output_path
    ).sessions


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and feature means for each stored segment."""
    return segments.segment_profile(load(spark, data_dir, "training_sessions"))


def name_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session's stored cluster to the archetype and canonical ID the nudge rules use."""
    sessions = segments.with_archetypes(load(spark, data_dir, "training_sessions"))
    return sessions.select("user_session", CLUSTER, "canonical_cluster", "archetype")


def user_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent archetype across their sessions."""
    return segments.user_archetypes(load(spark, data_dir, "training_sessions"))


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new sessions to the saved training segments without refitting."""
    segmentation_path = (
        f"{create_scratch_folder(spark, 'segment-assign')}/segmentation.json"
    )
    save_segmentation(
        spark, _build_training_segmentation(spark, data_dir), segmentation_path
    )
    assigned = jobs.assign_segments(
        spark, table_path(data_dir, "stored_features"), segmentation_path
    )
    return assigned.select("user_session", CLUSTER, "distance")


def segment_refresh(
    spark: SparkSession, data_dir: str, iterations: int = jobs.REFRESH_ITERATIONS
) -> DataFrame:
    """Refit the centroids on new sessions and return each session's old and new segment."""
    segmentation_path = (
        f"{create_scratch_folder(spark, 'segment-refresh')}/segmentation.json"
    )
    segmentation = _build_training_segmentation(spark, data_dir)
    features_path = table_path(data_dir, "stored_features")
    return jobs.refresh_segments(
        spark, segmentation, features_path, segmentation_path, iterations
    )


def segment_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the elbow method for k = 1 to 8 to validate the choice of three clusters."""
    return clustering.elbow(drop_incomplete_rows(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores to measure how well each stored segment is separated."""
    return segments.silhouettes(load(spark, data_dir, "training_sessions"))


def _build_training_segmentation(
    spark: SparkSession, data_dir: str
) -> segments.Segmentation:
    training_sessions = load(spark, data_dir, "training_sessions")
    return segments.Segmentation.of_clusters(
        segments.cluster_moments(training_sessions)
    )
