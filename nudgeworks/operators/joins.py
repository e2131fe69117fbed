"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.session import materialize

# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
HOT_KEYS = 1000
# Keys with fewer rows than this are too small to cause straggler tasks.
HOT_KEY_MIN_ROWS = 1000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_HASHES = 1_000_000


def skew_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread: Sequence[str],
) -> DataFrame:
    """Left-join `lookup`, which has one row per key, onto `df`. Null keys never match.

    `weight` names a lookup column holding a positive estimate of each key's row count; it is
    dropped from the output. Lookup rows for up to `HOT_KEYS` of the most frequent keys are
    broadcast, and the remaining keys use a shuffle join. Rows with a hot or null key need no match
    from that join, so they are salted by their `spread` columns to distribute them across
    partitions. Hot keys that the estimates miss are left to adaptive query execution (AQE), which
    can always split this join.

    The join keys must have the same types on both sides. `lookup` is read twice; if it is an
    aggregate, both reads share one shuffle.
    """
    keys = list(keys)
    value_cols = [name for name in lookup.columns if name not in (*keys, weight)]
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    lookup = lookup.filter(has_key).withColumnRenamed(weight, "_weight")
    hot_lookup = (
        lookup.filter(f"_weight >= {HOT_KEY_MIN_ROWS}")
        .orderBy(F.desc("_weight"), *keys)
        .limit(HOT_KEYS)
        .selectExpr(
            *keys, "true AS _is_hot", *(f"{name} AS _hot_{name}" for name in value_cols)
        )
    )
    # This filter does not change the result. It makes both reads of the lookup require the same
    # columns, so they can share a shuffle.
    shuffle_lookup = lookup.filter("_weight > 0").withColumn(
        "_route", F.xxhash64(*keys)
    )
    # The input partition id distinguishes identical rows and, unlike a random salt, is stable
    # across task retries.
    salt = F.xxhash64(F.spark_partition_id(), *spread)
    routing_key = F.when(has_key & F.isnull("_is_hot"), F.xxhash64(*keys)).otherwise(
        salt
    )
    return (
        df.join(F.broadcast(hot_lookup), keys, "left")
        .withColumn("_route", routing_key)
        .join(shuffle_lookup, [*keys, "_route"], "left")
        .selectExpr(
            *df.columns,
            *(f"coalesce(_hot_{name}, {name}) AS {name}" for name in value_cols),
        )
    )


def broadcast_or_skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a usually small `lookup`, broadcasting it to avoid shuffling `df`.

    Falls back to `skew_left_join` if the lookup's measured size exceeds `max_bytes`.
    """
    lookup = materialize(lookup)
    [(size_bytes,)] = lookup.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).collect()
    if (size_bytes or 0) <= max_bytes:
        joined = df.join(F.broadcast(lookup.drop(weight)), list(keys), "left")
        return joined.select(*df.columns, *lookup.drop(weight, *keys).columns)
    return skew_left_join(df, lookup, keys, weight, spread)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is in `right`, treating null keys as equal."""
    return _with_key_match(left, right, keys).filter("_found").select(*left.columns)


def prefiltered_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `null_safe_semi_join` on two large tables that usually have few keys in common.

    Key hashes are joined first. If the common hashes are few enough to broadcast, only their rows
    are shuffled. The final match always uses the actual keys, which must have the same types on
    both sides.
    """
    key_hash, sides = F.xxhash64(*keys), (left, right)
    left_hashes, right_hashes = (
        side.select(key_hash.alias("_digest")).distinct() for side in sides
    )
    common_hashes = materialize(left_hashes.join(right_hashes, "_digest"))
    if common_hashes.count() <= MAX_BROADCAST_HASHES:
        hash_matches = key_hash == F.col("_digest")
        left, right = (
            side.join(F.broadcast(common_hashes), hash_matches, "semi")
            for side in sides
        )
    return null_safe_semi_join(left, right, keys)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, treating null keys as equal."""
    return (
        _with_key_match(left, right, keys)
        .filter("_found IS NULL")
        .select(*left.columns)
    )


def _with_key_match(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Hot keys are detected by their frequency in `right`. The struct makes the join null-safe.
    join_key = F.struct(*keys)
    key_counts = (
        right.groupBy(join_key.alias("_key")).count().withColumn("_found", F.lit(True))
    )
    return skew_left_join(
        left.withColumn("_key", join_key),
        key_counts,
        ["_key"],
        "count",
        spread=left.columns,
    )
