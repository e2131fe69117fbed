"""Single-pass approximations using fixed-size sketches, for when exact results cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nudgeworks.functions.numbers import sql_is_finite
from nudgeworks.operators.events import filter_valid_time
from nudgeworks.operators.shapes import aggregate_to_rows

PERCENTS = (1, 25, 50, 75, 85, 95, 99)
# An approximate quantile's rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
TRAILING_DAYS = 7

# Minimum fraction of events for a key to be reported as a heavy hitter.
HEAVY_HITTER_FRACTION = 0.0015
# With this many counters, a key's count is off by at most 0.035% of the events.
_TRACKED_KEYS = 10_000

_MAX_SKETCHES = 4096


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return (feature, percent, value_count, estimate) over each column's finite values."""
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)

    def build_aggregates(name: str) -> dict[str, str]:
        value = f"if({sql_is_finite(name)}, double({name}), NULL)"
        return {
            "feature": f"'{name}'",
            "value_count": f"count({value})",
            "estimates": f"percentile_approx({value}, array({probabilities}), {QUANTILE_ACCURACY})",
        }

    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        aggregate_to_rows(_group_all_rows(df), map(build_aggregates, columns))
        .select("feature", "value_count", estimates.alias("percent", "estimate"))
        .select("feature", "percent", "value_count", "estimate")
    )


def approx_reach(events: DataFrame) -> DataFrame:
    """Return daily event counts with approximate distinct users, sessions and 7-day users."""

    def build_sketch(key: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
        return F.hll_sketch_agg(hashed, _REGISTER_BITS)

    def estimate_distinct(sketches: Column) -> Column:
        merged = F.hll_union_agg(sketches)
        # An unmerged sketch's estimate depends on input order. A self-union forces it to use
        # only the registers, which are unaffected by ordering or duplicates.
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    daily_df = (
        filter_valid_time(events)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            build_sketch("user_id").alias("users"),
            build_sketch("user_session").alias("sessions"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_df.withColumn("days_later", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            estimate_distinct(F.when(is_same_day, F.col("users"))).alias("users"),
            estimate_distinct(F.when(is_same_day, F.col("sessions"))).alias("sessions"),
            estimate_distinct(F.col("users")).alias("users_7d"),
        )
        .filter(F.col("event_count") > 0)
    )


def find_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find users and sessions with at least `HEAVY_HITTER_FRACTION` of the non-null-key events."""

    def build_aggregates(kind: str, key: str) -> dict[str, str]:
        top_k_sql = (
            f"approx_top_k({key}, {int(2 / HEAVY_HITTER_FRACTION)}, {_TRACKED_KEYS})"
        )
        return {
            "key_kind": f"'{kind}'",
            "leaders": f"cast({top_k_sql} AS array<struct<key_value: string, event_estimate: long>>)",
            "total_events": f"count({key})",
        }

    row_specs = [
        build_aggregates("user", "user_id"),
        build_aggregates("session", "user_session"),
    ]
    is_heavy_hitter = (
        F.col("event_estimate") >= F.col("total_events") * HEAVY_HITTER_FRACTION
    )
    return (
        aggregate_to_rows(_group_all_rows(events), row_specs)
        .select("key_kind", F.inline("leaders"), "total_events")
        .filter(F.col("key_value").isNotNull() & is_heavy_hitter)
    )


def _group_all_rows(df: DataFrame) -> GroupedData:
    """Group all rows together, capping the partition count so one task can merge the sketches."""
    return df.coalesce(_MAX_SKETCHES).groupBy()
