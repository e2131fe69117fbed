"""Exact row positions, running totals and quantiles without a single-task window per group.

Rows are range-partitioned by their sort order. Each partition is processed by one task and
then offset by the totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.operators.shapes import unpivot_features
from nudgeworks.session import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based `position` in the total order given by `order_by`."""
    # Range boundaries are sampled, so materialize them before anything depends on them.
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    # Encode the offsets as a single literal, regardless of the partition count.
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[partition_id]
    return indexed_df.withColumn(
        "position", offset + F.col("position") % (1 << _ROW_BITS)
    )


def partition_by_range(
    histogram: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition by `group_cols` and `order_col`, adding the partition ID as `range_no`."""
    partitioned_df = histogram.repartitionByRange(*group_cols, order_col)
    return materialize(partitioned_df.withColumn("range_no", F.spark_partition_id()))


def running_totals(
    histogram: DataFrame, group_cols: Sequence[str], order_col: str, count_col: str
) -> DataFrame:
    """Add `before` and `total` to a table with one row per group and `order_col` value.

    `before` sums `count_col` over the group's lower values, and `total` over the whole group.
    """
    # A struct join key is null-safe, so groups with null keys still match.
    join_key = F.struct(*group_cols, "range_no")
    partitioned_df = partition_by_range(histogram, group_cols, order_col).withColumn(
        "_piece", join_key
    )
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group_cols))
    offsets_df = (
        partitioned_df.groupBy("_piece")
        .agg(F.sum(count_col).alias(count_col))
        .select(
            "_piece",
            (
                F.sum(count_col).over(group_window.orderBy("_piece.range_no"))
                - F.col(count_col)
            ).alias("_offset"),
            F.sum(count_col).over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "before", F.sum(count_col).over(running_window) - F.col(count_col)
        )
        .join(offsets_df, "_piece")
        .withColumn("before", F.col("before") + F.col("_offset"))
        .drop("_piece", "_offset", "range_no")
    )


def value_ranks(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return (feature, value, count, before, total) for each distinct value of each column.

    If given, `weight_col` holds the frequency weight of each row.
    """
    weighted_df = df.withColumn("count", F.col(weight_col) if weight_col else F.lit(1))
    unpivoted_df = unpivot_features(weighted_df, columns, keep=["count"])
    histogram = unpivoted_df.groupBy("feature", "value").agg(
        F.sum("count").alias("count")
    )
    return running_totals(histogram, ["feature"], "value", "count")


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[Column], Sequence[Column]],
    weight_col: str | None = None,
) -> dict[str, list[float]]:
    """Collect each column's distinct values at a few positions in its ascending sort order.

    `positions_fn` maps the row count to the requested zero-based positions.
    """
    start, count = F.col("before"), F.col("count")
    is_requested = F.exists(
        F.array(*positions_fn(F.col("total"))),
        lambda pos: (start <= pos) & (pos < start + count),
    )
    rows = (
        value_ranks(df, columns, weight_col)
        .filter(is_requested)
        .select("feature", "value")
        .collect()
    )
    return {
        name: sorted(row.value for row in rows if row.feature == name)
        for name in columns
    }
