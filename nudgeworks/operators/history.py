"""Point-in-time features, computed without leakage from later events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.times import seconds_interval
from nudgeworks.operators import features
from nudgeworks.operators.events import merge_measures, to_activity, filter_valid_time
from nudgeworks.operators.joins import HOT_KEY_MIN_ROWS, skew_left_join
from nudgeworks.session import materialize

_USER_DAY_KEYS = ["user_id", "event_date"]
_COUNT_COLUMNS = ["carts", "removes", "purchases", "priced_purchases", "purchase_sum"]


def to_timestamped_activity(events: DataFrame) -> DataFrame:
    """Convert events with a valid timestamp to activity rows, with the timestamp in `first_seen`."""
    return to_activity(filter_valid_time(events))


def with_user_history(df: DataFrame, activity: DataFrame, as_of: Column) -> DataFrame:
    """Add user features computed from timestamped activity up to and including `as_of`.

    `df` is read twice, so materialize it if it is expensive. Rows without a `user_id` get nulls.
    """
    df = df.withColumn("_second", as_of)
    history = _running_totals(activity, df.select("user_id", "_second")).select(
        "user_id",
        "_second",
        "return_visit_frequency",
        "purchases",
        *features.shopper_features(),
    )
    return df.join(history, ["user_id", "_second"], "left").drop("_second")


def point_in_time_features(events: DataFrame) -> DataFrame:
    """Compute each session's user features from events strictly before the session start."""
    activity = to_timestamped_activity(events)
    sessions = materialize(
        features.session_stats(activity.filter(F.col("user_session").isNotNull()))
        .filter(F.col("user_id").isNotNull())
        .select("user_session", "user_id", "session_start")
    )
    # Event times have second precision, so subtracting one second makes the cutoff exclusive.
    return with_user_history(
        sessions, activity, F.col("session_start") - seconds_interval(1)
    ).select(
        *sessions.columns,
        F.col("return_visit_frequency").alias("prior_visit_days"),
        F.col("purchases").alias("prior_purchases"),
        F.col("hist_avg_purchase_price").alias("prior_avg_purchase_price"),
        F.col("cart_churn_rate").alias("prior_cart_churn_rate"),
    )


def first_cart_time() -> Column:
    """Return the `cart_time` aggregate: the earliest cart event time in timestamped activity."""
    return F.expr("min(if(carts > 0, first_seen, NULL)) AS cart_time")


def signals_at_cart_time(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute signals from timestamped activity as of `cart_time`, for sessions that have one.

    `sessions` must include an approximate `events` count, which is used to detect hot keys.
    """
    # Crawler sessions rarely have a cart event, but the join must still treat them as hot keys.
    carts = materialize(
        sessions.filter(f"cart_time IS NOT NULL OR events >= {HOT_KEY_MIN_ROWS}")
    )
    with_carts = skew_left_join(
        activity, carts, ["user_session"], "events", spread=["product_id"]
    )
    activity_as_of_cart = with_carts.filter("first_seen <= cart_time")
    signals = features.session_signals(
        activity_as_of_cart, carts.drop("events").columns
    )
    return signals.drop("user_count", "last_load_date")


def with_user_features_at_cart_time(
    signals: DataFrame, activity: DataFrame
) -> DataFrame:
    """Add user and derived features as of `cart_time` to the output of `signals_at_cart_time`."""
    with_history = with_user_history(signals, activity, F.col("cart_time"))
    return features.fill_defaults(features.derive_features(with_history))


def cart_time_features(events: DataFrame) -> DataFrame:
    """Build features as of each session's first cart event, labeled with `purchased_later`."""
    activity = to_timestamped_activity(events)
    session_activity = activity.filter("user_session IS NOT NULL")
    last_purchase = F.expr("max(if(purchases > 0, first_seen, NULL)) AS last_purchase")
    sessions = (
        session_activity.groupBy("user_session")
        .agg(first_cart_time(), last_purchase, *merge_measures(["events"]))
        .withColumn("purchased_later", F.expr("if(last_purchase > cart_time, 1, 0)"))
        .drop("last_purchase")
    )
    signals = materialize(signals_at_cart_time(sessions, session_activity))
    return with_user_features_at_cart_time(signals, activity).select(
        *schemas.SESSION_FEATURES.names, "cart_time", "purchased_later"
    )


def user_ticks(activity: DataFrame) -> DataFrame:
    """Pre-aggregate timestamped activity to the coarsest grain `with_user_history` supports."""
    grouped = activity.filter("user_id IS NOT NULL").groupBy(
        *_USER_DAY_KEYS, _counter_update_time().alias("_second")
    )
    return grouped.agg(*merge_measures(["first_seen", *_COUNT_COLUMNS])).drop("_second")


def _counter_update_time() -> Column:
    # Views only affect the first visit time of each day, so they collapse into one row per day.
    return F.expr("if(carts + removes + purchases > 0, first_seen, NULL)")


def _running_totals(activity: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Compute running totals at each distinct (`user_id`, `_second`) in `as_of_times`.

    Totals are accumulated in two stages: by second within each day, then across previous days.
    This bounds each window partition by the seconds in a day or the number of dates, regardless
    of how many events a user has.
    """
    updates = activity.withColumn("_second", _counter_update_time())
    lookups = as_of_times.selectExpr(
        "*", "date(_second) AS event_date", "true AS asked"
    )
    per_second_totals = (
        updates.unionByName(lookups, allowMissingColumns=True)
        .filter("user_id IS NOT NULL")
        .groupBy(*_USER_DAY_KEYS, "_second")
        .agg(
            *merge_measures(["first_seen", *_COUNT_COLUMNS]),
            F.max("asked").alias("asked"),
        )
    )

    day_window = Window.partitionBy(*_USER_DAY_KEYS).orderBy("_second")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intraday_totals = materialize(
        per_second_totals.select(
            *_USER_DAY_KEYS,
            "_second",
            "asked",
            F.lead("_second").over(day_window).isNull().alias("ends_day"),
            F.min("first_seen").over(running_window).alias("first_seen"),
            *(F.sum(name).over(running_window).alias(name) for name in _COUNT_COLUMNS),
        ).filter("asked OR ends_day")
    )

    user_window = Window.partitionBy("user_id").orderBy("event_date")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_totals = intraday_totals.filter("ends_day").select(
        *_USER_DAY_KEYS,
        F.count("first_seen").over(prior_days_window).alias("earlier_visits"),
        *(
            F.sum(name).over(prior_days_window).alias(f"earlier_{name}")
            for name in _COUNT_COLUMNS
        ),
    )
    return (
        intraday_totals.filter("asked")
        .join(prior_days_totals, _USER_DAY_KEYS)
        .selectExpr(
            "user_id",
            "_second",
            "earlier_visits + if(first_seen <= _second, 1, 0) AS return_visit_frequency",
            *(
                f"zeroifnull({name}) + zeroifnull(earlier_{name}) AS {name}"
                for name in _COUNT_COLUMNS
            ),
        )
    )
