"""Cart abandonment: products added to a cart but not purchased within the grace period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.functions.times import (
    epoch_seconds,
    seconds_interval,
    time_bucket_index,
)
from nudgeworks.operators.events import is_event_type, filter_valid_time

# A product is abandoned if it is not purchased within this many seconds of its first cart event.
GRACE_SECONDS = 30 * 60

ITEM_KEYS = ["user_session", "product_id"]


def filter_item_events(events: DataFrame) -> DataFrame:
    """Return the events that have a valid time, a session and a product."""
    return filter_valid_time(events.dropna(subset=ITEM_KEYS))


def aggregate_to_time_buckets(events: DataFrame) -> DataFrame:
    """Aggregate to the first and last time per item, event type and half-hour bucket (`slot`).

    Expects the output of `filter_item_events`. Outcomes stay exact even if a late event changes
    the first cart time: the grace period spans the end of one bucket and the start of the next,
    so it contains an event if and only if it contains the earlier bucket's last event or the
    later bucket's first.
    """
    event_time = F.col("event_time")
    bucket = time_bucket_index(epoch_seconds(event_time), GRACE_SECONDS)
    relevant_events = events.filter(
        is_event_type("cart", "remove_from_cart", "purchase")
    )
    return merge_slots(
        relevant_events.withColumns(
            {"slot": bucket, "first": event_time, "last": event_time}
        )
    )


def merge_slots(buckets: DataFrame) -> DataFrame:
    """Merge `aggregate_to_time_buckets` results from multiple batches."""
    return buckets.groupBy(*ITEM_KEYS, "event_type", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def purchase_deadline(cart_time: Column) -> Column:
    """Return the latest time an item can be purchased without counting as abandoned."""
    return cart_time + seconds_interval(GRACE_SECONDS)


def due_bucket_range(start: Column, end: Column) -> list[Column]:
    """Return the first and last bucket of carts with a deadline between `start` and `end`."""
    return [
        time_bucket_index(epoch_seconds(timestamp), GRACE_SECONDS) - 1
        for timestamp in (start, end)
    ]


def filter_due_carts(buckets: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the buckets whose first cart event has a deadline between `start` and `end`."""
    # The bucket range predicate is redundant, but lets Spark skip files outside the range.
    candidates = buckets.filter(
        is_event_type("cart") & F.col("slot").between(*due_bucket_range(start, end))
    )
    return candidates.filter(purchase_deadline(F.col("first")).between(start, end))


def cart_outcomes(buckets: DataFrame) -> DataFrame:
    """Return each item's `cart_time` and whether it `was_bought` or `was_removed` by its deadline."""
    carts = (
        buckets.filter(is_event_type("cart"))
        .groupBy(*ITEM_KEYS)
        .agg(F.min("first").alias("cart_time"))
    )
    cart_time = F.col("cart_time")
    first_in_grace, last_in_grace = (
        F.col(name).between(cart_time, purchase_deadline(cart_time))
        for name in ("first", "last")
    )

    def has_event_in_grace_period(event_type: str) -> Column:
        return (
            F.count_if(is_event_type(event_type) & (first_in_grace | last_in_grace)) > 0
        )

    return (
        carts.join(buckets.filter(~is_event_type("cart")), ITEM_KEYS, "left")
        .groupBy(*ITEM_KEYS, "cart_time")
        .agg(
            has_event_in_grace_period("purchase").alias("was_bought"),
            has_event_in_grace_period("remove_from_cart").alias("was_removed"),
        )
    )
