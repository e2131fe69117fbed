"""Calibration reports and isotonic calibration for purchase probabilities."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.operators.evaluation import score_histogram
from nudgeworks.operators.joins import broadcast_or_skew_join
from nudgeworks.operators.ranking import running_totals
from nudgeworks.operators.shapes import choose_partition_count
from nudgeworks.schemas import PROBABILITY
from nudgeworks.session import materialize, ship_package

# Calibration steps are looked up by an equi-join on this many equal-width bins of [0, 1].
_LOOKUP_CELLS = 256


def calibration_report(scored: DataFrame) -> DataFrame:
    """Compute predicted and observed rates and lift per run and decile. Ties share a decile."""
    ranked = running_totals(
        score_histogram(scored, ["run_id"]), ["run_id"], PROBABILITY, "rows"
    )
    decile = F.expr("int(1 + 10 * (total - before - rows) div total)")
    run_window = Window.partitionBy("run_id")
    observed_rate = F.col("positives") / F.col("predictions")
    base_rate = F.sum("positives").over(run_window) / F.sum("predictions").over(
        run_window
    )
    return (
        ranked.groupBy("run_id", decile.alias("decile"))
        .agg(
            F.sum("rows").alias("predictions"),
            F.sum("positives").alias("positives"),
            (F.sum(F.col(PROBABILITY) * F.col("rows")) / F.sum("rows")).alias(
                "mean_probability"
            ),
        )
        .withColumns(
            {
                "observed_rate": observed_rate,
                "lift": F.try_divide(observed_rate, base_rate),
            }
        )
        .drop("positives")
    )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit exact isotonic regression per run, as steps from `lower` to `upper` with a `rows` count.

    Pooling adjacent violators is order-independent, so each score range is first pooled within
    its own partition and only the resulting pools are merged per run. Their rates are strictly
    increasing fractions, so n rows produce at most about n^(2/3) pools. A worker holds only those
    pools and one Arrow batch in memory, regardless of the size of the prediction log.
    """
    histogram = materialize(
        score_histogram(scored, ["run_id"]).withColumnRenamed(PROBABILITY, "lower")
    )
    num_partitions = choose_partition_count(
        histogram.count(), scored.sparkSession.sparkContext.defaultParallelism
    )
    partial_pools = _pool_within_partitions(
        histogram.repartitionByRange(num_partitions, "run_id", "lower")
    )
    score_window = Window.partitionBy("run_id").orderBy("lower")
    return _pool_within_partitions(partial_pools.repartition("run_id")).select(
        "run_id",
        F.when(F.row_number().over(score_window) == 1, 0.0)
        .otherwise(F.col("lower"))
        .alias("lower"),
        F.lead("lower", default=float("inf")).over(score_window).alias("upper"),
        (F.col("positives") / F.col("rows")).alias("calibrated_probability"),
        "rows",
    )


def apply_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `calibrated_probability` from the step containing each score; null for unfitted runs."""
    first_bin, last_bin = (
        F.floor(F.least(bound, F.lit(1.0)) * _LOOKUP_CELLS)
        for bound in ("lower", "upper")
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("upper", "calibrated_probability"))
    )
    lookup = (
        steps.withColumn("_cell", F.explode(F.sequence(first_bin, last_bin)))
        .groupBy("run_id", "_cell")
        .agg(sorted_steps.alias("_steps"), F.sum("rows").alias("rows"))
    )
    probability = F.col(PROBABILITY)
    binned = scored.withColumn("_cell", F.floor(probability * _LOOKUP_CELLS))
    matching_step = F.get(
        F.filter("_steps", lambda step: probability < step["upper"]), 0
    )
    return broadcast_or_skew_join(
        binned, lookup, ["run_id", "_cell"], "rows", scored.columns
    ).select(
        *scored.columns,
        matching_step["calibrated_probability"].alias("calibrated_probability")
    )


def pool_adjacent_violators(pools: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent pools, sorted by run and score, until each run's rates strictly increase.

    Each pass merges every sequence of consecutive pools with non-increasing rates.
    """
    run_indices = (
        pools["run_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    row_counts = pools["rows"].to_numpy()
    positives = pools["positives"].to_numpy()
    first_indices = np.arange(len(pools))
    while True:
        is_pool_start = np.r_[
            True,
            (np.diff(positives / row_counts) > 0)
            | (np.diff(run_indices[first_indices]) != 0),
        ]
        if is_pool_start.all():
            merged = pools.select(["run_id", "lower"]).take(first_indices)
            return pa.record_batch(
                [*merged.columns, row_counts, positives], schema=pools.schema
            )
        pool_starts = np.flatnonzero(is_pool_start)
        first_indices = first_indices[pool_starts]
        row_counts = np.add.reduceat(row_counts, pool_starts)
        positives = np.add.reduceat(positives, pool_starts)


def _pool_within_partitions(pools: DataFrame) -> DataFrame:
    def pool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_pools = []
        for batch in batches:
            merged_pools = [
                pool_adjacent_violators(pa.concat_batches([*merged_pools, batch]))
            ]
        yield from merged_pools

    ship_package(pools.sparkSession)
    return pools.sortWithinPartitions("run_id", "lower").mapInArrow(
        pool_batches, pools.schema
    )
