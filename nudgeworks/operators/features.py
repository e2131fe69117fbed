"""Session and user features, computed from activity.

Every aggregation of raw rows by session or user alone uses map-side partial aggregation, so a hot
key, such as a crawler with a third of all events, is reduced across many tasks before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions import times
from nudgeworks.functions.numbers import ratio
from nudgeworks.operators.events import MEASURES, merge_measures, roll_up, to_activity
from nudgeworks.operators.joins import skew_left_join

# Default for each feature when a session has no data to compute it from.
FEATURE_DEFAULTS = {
    "session_avg_hesitation_time": 0.0,
    "return_visit_frequency": 1,
    "hist_avg_purchase_price": 0.0,
    "cart_churn_rate": 0.0,
    "category_focus_ratio": 0.0,
    "relative_price_anchor": 0.0,
}

# Dimensions that signals group by within a session. Activity may be pre-aggregated to this grain.
SESSION_FACETS = ["user_id", "product_id", "category_code"]

# A session's owner is the user of its earliest event; the lowest id breaks ties, and null times
# and ids sort last. Epoch seconds and id are packed into one number, because a struct would force
# a sort aggregate instead of a hash aggregate.
_OWNER_PRECEDENCE = f"""CASE WHEN first_seen IS NOT NULL OR user_id IS NOT NULL THEN
    nvl(bigint(first_seen - {times.EPOCH}), 999999999999) * 100000000000000000000BD
    + nvl(user_id, 10000000000000000000BD) END"""


def session_features(events: DataFrame) -> DataFrame:
    """Build the eleven-column feature table, with one row per session, including the null session.

    User features cover the whole log, including later sessions. See `operators.history` for the
    point-in-time versions.
    """
    activity = to_activity(events)
    sessions = with_user_profile(session_signals(activity), user_profiles(activity))
    return fill_defaults(derive_features(sessions)).select(
        *schemas.SESSION_FEATURES.names
    )


def shopper_features() -> list[Column]:
    """Return the cart churn rate and average purchase price columns for aggregated activity."""
    return [
        ratio(F.col("removes"), F.col("carts")).alias("cart_churn_rate"),
        F.try_divide("purchase_sum", "priced_purchases").alias(
            "hist_avg_purchase_price"
        ),
    ]


def user_profiles(activity: DataFrame) -> DataFrame:
    """Compute visit days, cart churn and average purchase price per user. Supports streaming."""
    # The set is bounded by the number of dates, not events. Null dates count as one extra day.
    visit_days = F.size(F.collect_set("event_date")) + F.max(
        F.col("event_date").isNull().cast("long")
    )
    return (
        activity.groupBy("user_id")
        .agg(visit_days.alias("return_visit_frequency"), *merge_measures(MEASURES))
        .select(
            "user_id",
            "return_visit_frequency",
            F.col("carts").alias("total_carts"),
            F.col("removes").alias("total_removes"),
            *shopper_features(),
            "last_seen",
            F.col("last_load_date").alias("user_load_date"),
            "events",
        )
    )


def session_stats(activity: DataFrame) -> DataFrame:
    """Compute each session's owner, user count, depth, start time and average price."""
    visits = roll_up(activity, ["user_session", "user_id"])
    return visits.groupBy("user_session").agg(*_visit_aggregates())


def product_hesitation(activity: DataFrame) -> DataFrame:
    """Compute signed seconds from first view to first cart or purchase, per session and product."""
    keys = ["user_session", "product_id"]
    return roll_up(activity, keys).select(
        *keys,
        "first_view_time",
        "first_action_time",
        hesitation_seconds().alias("hesitation_time"),
    )


def hesitation_seconds() -> Column:
    """Return the seconds from first view to first action, or null if either is missing."""
    return times.seconds_between(F.col("first_view_time"), F.col("first_action_time"))


def session_hesitation(products: DataFrame) -> DataFrame:
    """Average the `product_hesitation` times per session, ignoring nulls."""
    return products.groupBy("user_session").agg(_avg_hesitation_time())


def category_views(events: DataFrame) -> DataFrame:
    """Count views per session and category. A null category forms its own group."""
    views = events.filter(F.col("event_type") == "view")
    return views.groupBy("user_session", "category_code").agg(
        F.count("*").alias("cat_view_count")
    )


def top_category_views(category_counts: DataFrame) -> DataFrame:
    """Aggregate `category_views` to each session's max views, total views and category count."""
    return category_counts.groupBy("user_session").agg(
        _max_category_views(),
        F.sum("cat_view_count").alias("session_depth"),
        F.count("*").alias("categories"),
    )


def category_shares(category_counts: DataFrame) -> DataFrame:
    """Add each category's share of session views and an `is_top` flag to `category_views`."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("user_session")
    totals = (
        top_category_views(category_counts)
        .withColumn("_key", join_key)
        .drop("user_session")
    )
    views = F.col("cat_view_count")
    return skew_left_join(
        category_counts.withColumn("_key", join_key),
        totals,
        ["_key"],
        "categories",
        ["category_code"],
    ).select(
        *category_counts.columns,
        (views / F.col("session_depth")).alias("view_share"),
        (views == F.col("max_cat_view_count")).alias("is_top"),
    )


def session_signals(
    activity: DataFrame, keys: Sequence[str] = ("user_session",)
) -> DataFrame:
    """Compute `session_stats`, `session_hesitation` and top category views in one row per session.

    Grouping sets aggregate each session by user, by product and by category in one scan and one
    shuffle, replacing three aggregations and two joins. Any additional `keys` must be constant
    within a session and are passed through to the output.
    """
    grouping_sets = [[*keys, facet] for facet in SESSION_FACETS]
    facet_totals = activity.groupingSets(grouping_sets, *keys, *SESSION_FACETS).agg(
        *(F.expr(f"grouping({facet}) = 0 AS by_{facet}") for facet in SESSION_FACETS),
        *merge_measures(MEASURES),
    )
    # Events with a null session are unrelated, so skip hesitation and category focus for them.
    has_session = F.col("user_session").isNotNull()
    views = F.col("views")
    visit_measures = [
        "first_seen",
        "last_load_date",
        "views",
        "price_sum",
        "priced_events",
    ]
    return (
        facet_totals.select(
            *keys,
            "user_id",
            *(
                F.expr(f"if(by_user_id, {name}, NULL) AS {name}")
                for name in visit_measures
            ),
            F.when(F.col("by_product_id") & has_session, hesitation_seconds()).alias(
                "hesitation_time"
            ),
            F.when(F.col("by_category_code") & has_session & (views > 0), views).alias(
                "cat_view_count"
            ),
        )
        # Most products are only viewed, so their rows can be dropped before the second shuffle.
        .filter(F.coalesce("views", "hesitation_time", "cat_view_count").isNotNull())
        .groupBy(*keys)
        .agg(*_visit_aggregates(), _avg_hesitation_time(), _max_category_views())
    )


def with_user_profile(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join user profiles onto sessions. Sessions without a `user_id` get nulls."""
    return skew_left_join(
        sessions, profiles, ["user_id"], weight="events", spread=["user_session"]
    )


def category_focus() -> Column:
    """Return the top category's share of session views, computed from the session signals."""
    return ratio(F.col("max_cat_view_count"), F.col("session_depth"))


def price_anchor() -> Column:
    """Return the ratio of the session's average price to the user's average purchase price."""
    return ratio(F.col("session_avg_price"), F.col("hist_avg_purchase_price"))


def with_daypart(sessions: DataFrame) -> DataFrame:
    """Add `is_weekend` and `time_of_day` from `session_start`."""
    start = F.col("session_start")
    return sessions.withColumns(
        {"is_weekend": times.is_weekend(start), "time_of_day": times.time_of_day(start)}
    )


def derive_features(sessions: DataFrame) -> DataFrame:
    """Add category focus, price anchor and daypart to session signals joined with user features."""
    return with_daypart(sessions).withColumns(
        {
            "category_focus_ratio": category_focus(),
            "relative_price_anchor": price_anchor(),
        }
    )


def with_products_viewed(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add an optional feature: the number of distinct products viewed in each session."""
    views = events.filter("event_type = 'view' AND user_session IS NOT NULL")
    products_viewed = F.count_distinct("product_id").alias("products_viewed")
    counts = views.groupBy("user_session").agg(products_viewed)
    return sessions.join(counts, "user_session", "left").fillna({"products_viewed": 0})


def fill_defaults(features: DataFrame) -> DataFrame:
    """Fill null features with their defaults, leaving NaN and infinity unchanged."""
    existing_cols = set(features.columns)
    return features.withColumns(
        {
            name: F.coalesce(name, F.lit(default))
            for name, default in FEATURE_DEFAULTS.items()
            if name in existing_cols
        }
    )


def _visit_aggregates() -> list[Column]:
    """Return the aggregates that roll up (session, user) rows to one row per session."""
    aggregates = [
        f"min_by(user_id, {_OWNER_PRECEDENCE}) AS user_id",
        "count(user_id) AS user_count",
        "sum(views) AS session_depth",
        "min(first_seen) AS session_start",
        "try_divide(sum(price_sum), sum(priced_events)) AS session_avg_price",
        "max(last_load_date) AS last_load_date",
    ]
    return [F.expr(aggregate) for aggregate in aggregates]


def _avg_hesitation_time() -> Column:
    return F.avg("hesitation_time").alias("session_avg_hesitation_time")


def _max_category_views() -> Column:
    return F.max("cat_view_count").alias("max_cat_view_count")
