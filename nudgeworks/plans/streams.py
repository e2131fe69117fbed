"""Streaming jobs, each run by replaying a full stored table with stops and restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks.functions.times import epoch_seconds
from nudgeworks.operators.segments import canonical_segmentation, cluster_moments
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import load
from nudgeworks.streaming.carts import CartAbandonment, CartNudges
from nudgeworks.streaming.experiments import ExposurePurchases, LiveTests
from nudgeworks.streaming.features import SessionSignals, UserProfiles
from nudgeworks.streaming.replay import ReplaySource, replay
from nudgeworks.streaming.scoring import NudgeMix, RequestHealth, RequestScoring
from nudgeworks.streaming.segments import AdaptiveSegments

_ARRIVAL_TIMES = {
    "shop_events": "load_date",
    "score_requests": "received_at",
    "prediction_log": "served_at",
    "exposures": "exposed_at",
}


def user_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update user profiles from the event stream."""
    return replay(
        partial(UserProfiles, spark),
        _load_replay_source(spark, data_dir, "shop_events"),
    )


def session_signals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update session depth, hesitation time and category focus."""
    return replay(
        partial(SessionSignals, spark),
        _load_replay_source(spark, data_dir, "shop_events"),
    )


def cart_nudges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a nudge at each session's first cart event in the stream."""
    segmentation = canonical_segmentation(load(spark, data_dir, "training_sessions"))
    model = RunStore(spark, data_dir).load().ensemble
    job_factory = partial(CartNudges, spark, segmentation=segmentation, model=model)
    return replay(job_factory, _load_replay_source(spark, data_dir, "shop_events"))


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for products added to a cart but not purchased within 30 minutes."""
    return replay(
        partial(CartAbandonment, spark),
        _load_replay_source(spark, data_dir, "shop_events"),
    )


def score_requests_stream(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Score each valid request once, as it arrives."""
    job_factory = partial(
        RequestScoring, spark, model=RunStore(spark, data_dir).load(run_id)
    )
    return replay(job_factory, _load_replay_source(spark, data_dir, "score_requests"))


def request_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring service's traffic, redeliveries and rejections by hour."""
    return replay(
        partial(RequestHealth, spark),
        _load_replay_source(spark, data_dir, "score_requests"),
    )


def nudge_mix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of served nudges over sliding one-hour windows."""
    return replay(
        partial(NudgeMix, spark), _load_replay_source(spark, data_dir, "prediction_log")
    )


def ab_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each experiment's counts and statistical significance as exposures arrive."""
    return replay(
        partial(LiveTests, spark), _load_replay_source(spark, data_dir, "exposures")
    )


def exposure_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchases made within 30 minutes after each exposure."""
    sources = (
        _load_replay_source(spark, data_dir, name)
        for name in ("exposures", "shop_events")
    )
    return replay(partial(ExposurePurchases, spark), *sources)


def adaptive_segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment centroids after incrementally updating them with newer sessions."""
    clusters = cluster_moments(load(spark, data_dir, "training_sessions"))
    # Feature rows have no timestamp, so replay them in session ID hash order.
    sessions = ReplaySource(
        load(spark, data_dir, "stored_features"), F.xxhash64("user_session")
    )
    return replay(
        partial(AdaptiveSegments, spark, clusters=clusters), sessions, deliveries=3
    )


def _load_replay_source(
    spark: SparkSession, data_dir: str, table_name: str
) -> ReplaySource:
    arrival_time = epoch_seconds(
        F.col(_ARRIVAL_TIMES[table_name]).cast("timestamp_ntz")
    )
    return ReplaySource(load(spark, data_dir, table_name), arrival_time)
