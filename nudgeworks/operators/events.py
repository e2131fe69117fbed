"""Parse and filter the event log, and convert it to mergeable activity rows.

An activity row holds counts, sums and min/max timestamps. Each event maps to one activity row, and
rows can be re-aggregated without losing accuracy, so batch, incremental and streaming jobs all
compute their features from the same columns with the same code.
"""

import datetime
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.times import parse_time
from nudgeworks.operators.shapes import with_column_evaluated_once

# Event types that end a user's hesitation time for a product.
ACTIONS = ("cart", "purchase")

# Aggregate function used to merge each measure across activity rows.
MEASURES = {
    "first_seen": "min",
    "last_seen": "max",
    "first_view_time": "min",
    "first_action_time": "min",
    "last_load_date": "max",
    "events": "sum",
    "views": "sum",
    "carts": "sum",
    "removes": "sum",
    "purchases": "sum",
    "price_sum": "sum",
    "priced_events": "sum",
    "purchase_sum": "sum",
    "priced_purchases": "sum",
}


def with_parsed_time(events: DataFrame) -> DataFrame:
    """Parse `event_time` as a timestamp (null if invalid) and add `event_date`.

    An already parsed `event_time` is left unchanged.
    """
    return _with_event_date(events.withColumn("event_time", _parse_event_time(events)))


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Parse timestamps as in `with_parsed_time`, dropping events without a valid one."""
    parsed = with_column_evaluated_once(events, "event_time", _parse_event_time(events))
    return _with_event_date(parsed.filter("event_time IS NOT NULL"))


def get_load_dates(events: DataFrame) -> list[datetime.date]:
    """Return the distinct load dates in ascending order."""
    return sorted(date for (date,) in events.select("load_date").distinct().collect())


def split_into_batches(events: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split events into `num_batches` batches of consecutive load dates, never splitting a date."""
    dates = get_load_dates(events)
    bounds = [len(dates) * i // num_batches for i in range(num_batches + 1)]
    return [
        events.filter(F.col("load_date").isin(dates[start:end]))
        for start, end in pairwise(bounds)
    ]


def is_event_type(*types: str) -> Column:
    """Return whether `event_type` exactly matches one of the given types."""
    return F.col("event_type").isin(*types)


def filter_views_and_actions(events: DataFrame) -> DataFrame:
    """Keep only view, cart and purchase events."""
    return events.filter(is_event_type("view", *ACTIONS))


def to_activity(events: DataFrame) -> DataFrame:
    """Convert each event to an activity row."""
    load_date = "load_date" if "load_date" in events.columns else "date(NULL)"
    return with_parsed_time(events).selectExpr(
        "user_session",
        "user_id",
        "product_id",
        "category_code",
        "event_date",
        "event_time AS first_seen",
        "event_time AS last_seen",
        "if(event_type = 'view', event_time, NULL) AS first_view_time",
        f"if(event_type IN {ACTIONS}, event_time, NULL) AS first_action_time",
        f"{load_date} AS last_load_date",
        "1L AS events",
        "if(event_type = 'view', 1L, 0L) AS views",
        "if(event_type = 'cart', 1L, 0L) AS carts",
        "if(event_type = 'remove_from_cart', 1L, 0L) AS removes",
        "if(event_type = 'purchase', 1L, 0L) AS purchases",
        "price AS price_sum",
        "if(price IS NOT NULL, 1L, 0L) AS priced_events",
        "if(event_type = 'purchase', price, NULL) AS purchase_sum",
        "if(event_type = 'purchase' AND price IS NOT NULL, 1L, 0L) AS priced_purchases",
    )


def merge_measures(measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that merge the given measures, preserving their names."""
    return [F.expr(f"{MEASURES[name]}({name}) AS {name}") for name in measures]


def roll_up(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate activity to one row per key. Spark prunes measures that are unused downstream."""
    return activity.groupBy(*keys).agg(
        *merge_measures(c for c in activity.columns if c in MEASURES)
    )


def quality_report(events: DataFrame) -> DataFrame:
    """Count the rows per `load_date` with each data quality issue that would distort features.

    A row is a duplicate if an identical event arrived on the same or an earlier load date.
    """
    failure_conditions = {
        "bad_times": F.col("event_time").isNull(),
        "late_rows": F.col("event_date") < F.col("load_date"),
        "unknown_types": ~is_event_type(*schemas.EVENT_TYPES)
        | F.col("event_type").isNull(),
        "missing_sessions": F.col("user_session").isNull(),
        "missing_users": F.col("user_id").isNull(),
        "bad_prices": (F.col("price") <= 0) | F.col("price").isNull(),
    }
    counts = (
        with_parsed_time(events)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    new_event_counts = (
        events.groupBy(*schemas.EVENTS.names)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .count()
    )
    duplicate_count = F.col("event_count") - F.zeroifnull("count")
    return counts.join(new_event_counts, "load_date", "left").select(
        "load_date",
        "event_count",
        duplicate_count.alias("repeated_rows"),
        *failure_conditions,
    )


def _parse_event_time(events: DataFrame) -> Column:
    time = F.col("event_time")
    return (
        time
        if events.schema["event_time"].dataType == schemas.TIMESTAMP_NTZ
        else parse_time(time)
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.expr("date(event_time)"))
