"""Attribute observed purchases to the exposures that preceded them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nudgeworks.functions.times import epoch_seconds, time_bucket_index
from nudgeworks.operators.events import is_event_type, filter_valid_time
from nudgeworks.operators.experiments import ARMS, ASSIGNMENT_KEYS, build_assignments
from nudgeworks.operators.joins import skew_left_join
from nudgeworks.session import materialize

# A purchase is attributed to exposures in the same session up to this many seconds earlier.
ATTRIBUTION_WINDOW_SECONDS = 30 * 60

EXPOSURE_KEYS = [*ASSIGNMENT_KEYS, "exposed_at"]

_TIMELINE_KEYS = ["user_session", "slot", "second"]
_PURCHASE_AGGREGATES = {
    "purchases": F.sum,
    "revenue": F.sum,
    "first_purchase_time": F.min,
}


def purchase_events(events: DataFrame) -> DataFrame:
    """Return (user_session, event_time, purchases, revenue) per purchase with a session and time."""
    purchases = events.filter(
        is_event_type("purchase") & F.col("user_session").isNotNull()
    )
    return filter_valid_time(purchases).selectExpr(
        "user_session", "event_time", "1L AS purchases", "zeroifnull(price) AS revenue"
    )


def purchases_after_assignment(
    assignments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return (experiment_id, arm, revenue) for each purchase, once per preceding assignment.

    A session's assignments, at most two per experiment, are collected into one row. For skewed
    sessions that row is broadcast, so their purchases stay distributed across tasks.
    """
    assignment = F.when(
        F.isnotnull("arm"), F.struct("experiment_id", "arm", "entered_at")
    )
    sessions = (
        assignments.unionByName(
            purchases.select("user_session"), allowMissingColumns=True
        )
        .groupBy("user_session")
        .agg(
            F.collect_list(assignment).alias("entries"),
            F.count_if(F.isnull("arm")).alias("bought"),
        )
    )
    return (
        skew_left_join(
            purchases, sessions, ["user_session"], "bought", spread=["event_time"]
        )
        .select("event_time", "revenue", F.inline("entries"))
        .filter("event_time >= entered_at")
        .select("experiment_id", "arm", "revenue")
    )


def compute_nudge_roi(
    exposures: DataFrame, events: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute post-exposure revenue by arm, incremental revenue, cost and ROI per experiment.

    Incremental revenue and ROI are null unless both arms have sessions to compare.
    """
    matched_exposures = exposures.join(experiments, "experiment_id", "left_semi")
    assignments = materialize(
        build_assignments(matched_exposures).select(*ASSIGNMENT_KEYS, "entered_at")
    )
    attributed_purchases = purchases_after_assignment(
        assignments, materialize(purchase_events(events))
    )
    arm_aggregates = (
        F.expr(f"sum(if(arm = '{arm}', {name}, 0)) AS {arm}_{name}")
        for arm in ARMS
        for name in ("sessions", "revenue")
    )
    arm_totals = (
        assignments.withColumn("sessions", F.lit(1))
        .unionByName(attributed_purchases, allowMissingColumns=True)
        .groupBy("experiment_id")
        .agg(*arm_aggregates)
    )
    treatment_sessions = F.col("treatment_sessions")
    baseline_revenue = F.nullifzero(treatment_sessions) * F.try_divide(
        "control_revenue", "control_sessions"
    )
    incremental_revenue = F.col("treatment_revenue") - baseline_revenue
    cost = F.col("nudge_cost") * treatment_sessions
    return (
        experiments.join(arm_totals, "experiment_id", "left")
        .fillna(0, arm_totals.columns)
        .select(
            *arm_totals.columns,
            incremental_revenue.alias("extra_revenue"),
            cost.alias("total_cost"),
            F.try_divide(incremental_revenue - cost, cost).alias("roi"),
        )
    )


def attribution_bucket(timestamp: Column) -> Column:
    """Return a timestamp's bucket. An exposure's purchases fall in its own bucket or the next."""
    return time_bucket_index(epoch_seconds(timestamp), ATTRIBUTION_WINDOW_SECONDS)


def match_purchases(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the purchase count, revenue and first purchase time per distinct matched exposure.

    A range join would pair every exposure in a skewed session with every nearby purchase. Instead,
    each attribution window is split into the tail of one bucket and the head of the next. Running
    totals from both ends of a bucket cover all its exposures, using at most one row per second.
    """
    exposure_seconds = epoch_seconds(F.col("exposed_at"))
    bucket = attribution_bucket(F.col("exposed_at"))
    tail = _half_window_struct("tail", bucket, F.ceil(exposure_seconds))
    head = _half_window_struct(
        "head", bucket + 1, F.floor(exposure_seconds) + ATTRIBUTION_WINDOW_SECONDS
    )
    half_windows = (
        exposures.select(*EXPOSURE_KEYS)
        .distinct()
        .select("*", F.inline(F.array(tail, head)))
    )

    event_time = F.col("event_time")
    bucketed_purchases = purchases.withColumns(
        {
            "slot": attribution_bucket(event_time),
            "second": epoch_seconds(event_time).cast("long"),
            "first_purchase_time": event_time,
        }
    )
    bucket_window = Window.partitionBy("user_session", "slot")
    running_totals = (
        bucketed_purchases.unionByName(
            half_windows.select(*_TIMELINE_KEYS), allowMissingColumns=True
        )
        .groupBy(*_TIMELINE_KEYS)
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _PURCHASE_AGGREGATES.items())
        )
        .select(
            *_TIMELINE_KEYS,
            _running_purchase_totals(bucket_window.orderBy("second")).alias("head"),
            _running_purchase_totals(bucket_window.orderBy(F.desc("second"))).alias(
                "tail"
            ),
        )
    )
    half_totals = F.expr("if(half = 'head', head, tail)")
    return (
        half_windows.join(running_totals, _TIMELINE_KEYS)
        .groupBy(*EXPOSURE_KEYS)
        .agg(
            *(
                agg_fn(half_totals[name]).alias(name)
                for name, agg_fn in _PURCHASE_AGGREGATES.items()
            )
        )
        .filter(F.col("purchases") > 0)
    )


def _half_window_struct(half: str, bucket: Column, second: Column) -> Column:
    fields = (
        F.lit(half).alias("half"),
        bucket.alias("slot"),
        second.cast("long").alias("second"),
    )
    return F.struct(*fields)


def _running_purchase_totals(window: WindowSpec) -> Column:
    return F.struct(
        *(
            agg_fn(name).over(window).alias(name)
            for name, agg_fn in _PURCHASE_AGGREGATES.items()
        )
    )
