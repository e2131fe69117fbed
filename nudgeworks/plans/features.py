"""Queries for the feature table, its intermediate steps and its point-in-time variants."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs.features import (
    FeatureTable,
    build_features,
    build_features_from_exports,
)
from nudgeworks.operators import features, funnels, history
from nudgeworks.operators.events import (
    split_into_batches,
    to_activity,
    filter_views_and_actions,
)
from nudgeworks.operators.shapes import null_column_names
from nudgeworks.session import create_scratch_folder
from nudgeworks.sources.raw_folder import restore_archive
from nudgeworks.sources.tables import load, table_path

_USER_FEATURES = [
    "return_visit_frequency",
    "hist_avg_purchase_price",
    "cart_churn_rate",
]


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eleven-column table of session and user features from the event log."""
    output_path = f"{create_scratch_folder(spark, 'session-features')}/features"
    return build_features(spark, table_path(data_dir, "shop_events"), output_path)


def csv_to_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table in a single job from the raw exports that convert successfully."""
    scratch_dir = create_scratch_folder(spark, "csv-to-features")
    raw_path, events_path, output_path = (
        f"{scratch_dir}/{name}" for name in ("raw", "events", "features")
    )
    restore_archive(load(spark, data_dir, "export_lines"), raw_path)
    return build_features_from_exports(spark, raw_path, events_path, output_path)


def session_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table after upserting three batches and replaying the last."""
    table = FeatureTable(spark, str(create_scratch_folder(spark, "feature-upsert")))
    batches = split_into_batches(_events(spark, data_dir), 3)
    for batch in [*batches, batches[-1]]:
        table.apply(batch)
    return table.read()


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days, cart adds, removals, cart churn and mean purchase price."""
    return _build_user_profiles(spark, data_dir).drop(
        "last_seen", "user_load_date", "events"
    )


def return_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates on which each user was active."""
    return _build_user_profiles(spark, data_dir).select(
        "user_id", "return_visit_frequency"
    )


def cart_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratio of cart removals to cart adds."""
    return _build_user_profiles(spark, data_dir).select("user_id", "cart_churn_rate")


def avg_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean purchase price."""
    return _build_user_profiles(spark, data_dir).select(
        "user_id", "hist_avg_purchase_price"
    )


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's owner, user count, depth, start time and mean price."""
    return features.session_stats(to_activity(_events(spark, data_dir))).drop(
        "last_load_date"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each session started on a weekend."""
    sessions = features.with_daypart(session_stats(spark, data_dir))
    return sessions.select("user_session", "session_start", "is_weekend")


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daypart in which each session started."""
    sessions = features.with_daypart(session_stats(spark, data_dir))
    return sessions.select("user_session", "session_start", "time_of_day")


def product_hesitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between viewing a product and acting on it, per session and product."""
    return features.product_hesitation(
        to_activity(filter_views_and_actions(_events(spark, data_dir)))
    )


def session_hesitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's mean hesitation time across its products."""
    return features.session_hesitation(product_hesitation(spark, data_dir))


def session_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each session's views across categories."""
    return features.category_shares(features.category_views(_events(spark, data_dir)))


def top_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count of each session's most viewed category."""
    sessions = features.top_category_views(
        features.category_views(_events(spark, data_dir))
    )
    return sessions.select("user_session", "max_cat_view_count")


def join_session_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join session statistics with hesitation and top category, without filling defaults."""
    return _build_session_signals(spark, data_dir).drop("user_count", "last_load_date")


def join_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session with its owner's user features, without filling defaults."""
    joined_df = features.with_user_profile(
        session_stats(spark, data_dir), _build_user_profiles(spark, data_dir)
    )
    return joined_df.select(
        "user_session", "user_id", "session_avg_price", *_USER_FEATURES
    )


def category_focus_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each session's views that fall in its top category."""
    focus_ratio = features.category_focus().alias("category_focus_ratio")
    return features.fill_defaults(
        _build_session_signals(spark, data_dir).select("user_session", focus_ratio)
    )


def relative_price_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's mean price relative to its user's mean purchase price."""
    price_anchor = features.price_anchor().alias("relative_price_anchor")
    return features.fill_defaults(
        join_user_profile(spark, data_dir).select("user_session", price_anchor)
    )


def fill_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each session's six features that have defaults, listing the filled ones in `defaulted`."""
    joined_df = features.with_user_profile(
        _build_session_signals(spark, data_dir), _build_user_profiles(spark, data_dir)
    )
    derived_df = features.derive_features(joined_df).select(
        "user_session",
        *features.FEATURE_DEFAULTS,
        null_column_names(features.FEATURE_DEFAULTS).alias("defaulted"),
    )
    return features.fill_defaults(derived_df)


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user history features as of just before the session started."""
    return history.point_in_time_features(_events(spark, data_dir))


def cart_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's features as of its first cart add, and whether a purchase followed."""
    return history.cart_time_features(_events(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view-to-cart-to-purchase funnel for each category."""
    return funnels.category_funnel(_events(spark, data_dir))


def daypart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session depth, conversion and cart abandonment by weekend flag and time of day."""
    return funnels.daypart_conversion(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shop_events")


def _build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_profiles(to_activity(_events(spark, data_dir)))


def _build_session_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.session_signals(to_activity(_events(spark, data_dir)))
