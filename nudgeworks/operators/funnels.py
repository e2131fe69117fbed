"""Conversion funnels by category and by time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.operators.events import merge_measures, roll_up, to_activity
from nudgeworks.operators.features import hesitation_seconds, with_daypart
from nudgeworks.operators.history import to_timestamped_activity
from nudgeworks.operators.ranking import running_totals

_PRODUCT_VIEW_KEYS = ["user_session", "product_id", "category_code"]


def category_funnel(events: DataFrame) -> DataFrame:
    """Compute the view-cart-purchase funnel and exact median hesitation time per category.

    The `looks` column counts each viewed product once per session.
    """
    histogram = (
        _product_view_outcomes(events.dropna(subset=["user_session", "product_id"]))
        .groupBy("category_code", "hesitation")
        .agg(
            *(F.count_if(step).alias(step) for step in ("looks", "carted", "purchased"))
        )
        .withColumn(
            "timed", F.when(F.col("hesitation").isNull(), 0).otherwise(F.col("looks"))
        )
    )
    first_rank = F.col("before")
    last_rank = F.col("before") + F.col("timed") - 1
    lower_median, upper_median = (
        F.max(
            F.when(F.floor(n / 2).between(first_rank, last_rank), F.col("hesitation"))
        )
        for n in (F.col("total") - 1, F.col("total"))
    )
    return (
        running_totals(histogram, ["category_code"], "hesitation", "timed")
        .groupBy("category_code")
        .agg(
            *(F.sum(step).alias(step) for step in ("looks", "carted", "purchased")),
            ((lower_median + upper_median) / 2).alias("median_hesitation"),
        )
    )


def daypart_conversion(events: DataFrame) -> DataFrame:
    """Summarize sessions, conversion, cart abandonment and depth by weekend flag and time of day."""
    activity = to_activity(events.filter(F.col("user_session").isNotNull()))
    sessions = roll_up(activity, ["user_session"]).withColumnRenamed(
        "first_seen", "session_start"
    )
    converted = F.col("purchases") > 0
    return (
        with_daypart(sessions)
        .groupBy("is_weekend", "time_of_day")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(converted).alias("converted_sessions"),
            F.count_if((F.col("carts") > 0) & ~converted).alias("abandoned_sessions"),
            (F.count_if(converted) / F.count("*")).alias("conversion_rate"),
            F.avg("views").alias("mean_depth"),
        )
    )


def _product_view_outcomes(events: DataFrame) -> DataFrame:
    """Return (category_code, hesitation, looks, carted, purchased) rows with additive flags.

    A viewed product counts as purchased if a cart event falls between its first view and last
    purchase in the session. The first and last cart times are almost always enough to decide this.
    Only when they fall on opposite sides of that interval does a semi join check the other cart
    events, and a match adds a row with only the `purchased` flag set.
    """
    event_time = F.col("first_seen")
    view_time = F.col("first_view_time")
    purchase_time = F.col("last_purchase")
    cart_time = F.when(F.col("carts") > 0, event_time)
    product_views = (
        to_timestamped_activity(events)
        .groupBy(*_PRODUCT_VIEW_KEYS)
        .agg(
            *merge_measures(["first_view_time", "first_action_time"]),
            F.min(cart_time).alias("first_cart"),
            F.max(cart_time).alias("last_cart"),
            F.max(F.when(F.col("purchases") > 0, event_time)).alias("last_purchase"),
        )
        .filter(view_time.isNotNull())
        .withColumn("hesitation", hesitation_seconds())
    )
    first_cart = F.col("first_cart")
    last_cart = F.col("last_cart")
    outcomes = product_views.select(
        "category_code",
        "hesitation",
        F.lit(True).alias("looks"),
        (last_cart >= view_time).alias("carted"),
        (
            first_cart.between(view_time, purchase_time)
            | last_cart.between(view_time, purchase_time)
        ).alias("purchased"),
    )
    carts = to_timestamped_activity(
        events.filter(F.col("event_type") == "cart")
    ).select(
        *(F.col(key).alias(f"cart_{key}") for key in _PRODUCT_VIEW_KEYS), event_time
    )
    join_conditions = [
        *(F.col(key).eqNullSafe(F.col(f"cart_{key}")) for key in _PRODUCT_VIEW_KEYS),
        event_time.between(view_time, purchase_time),
    ]
    additional_purchases = (
        product_views.filter(
            (first_cart < view_time)
            & (view_time <= purchase_time)
            & (purchase_time < last_cart)
        )
        .join(carts.distinct(), join_conditions, "left_semi")
        .select("category_code", "hesitation", F.lit(True).alias("purchased"))
    )
    return outcomes.unionByName(additional_purchases, allowMissingColumns=True)
