"""Replay stored tables through a streaming job to simulate a live run."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.operators.shapes import choose_partition_count
from nudgeworks.session import create_scratch_folder, run_concurrently
from nudgeworks.streaming.base import StreamJob


class ReplaySource(NamedTuple):
    """Rows to replay and a numeric expression that defines their arrival order."""

    rows: DataFrame
    arrival: Column


def replay(
    job_factory: Callable[[str], StreamJob], *sources: ReplaySource, deliveries: int = 2
) -> DataFrame:
    """Run a job over `deliveries` input batches, stopping after each, and return its result.

    `job_factory` builds the job from its directory. Each source feeds one of its input streams.
    """
    spark = sources[0].rows.sparkSession
    folder = create_scratch_folder(spark, "replay")
    job = job_factory(f"{folder}/job")
    row_counts, source_batches = zip(
        *run_concurrently(
            spark, partial(_split_into_batches, deliveries=deliveries), sources
        )
    )
    pending = {
        (batch_idx, stream_idx): batch_df
        for stream_idx, batches in enumerate(source_batches)
        for batch_idx, batch_df in enumerate(batches)
    }

    def stage_batch(key: tuple[int, int]) -> None:
        pending[key].write.parquet(f"{folder}/pending/{key[0]}/{key[1]}")

    run_concurrently(spark, stage_batch, pending)
    state_partitions = choose_partition_count(
        sum(row_counts), spark.sparkContext.defaultParallelism
    )
    input_dirs = [folder / f"input/{stream_idx}" for stream_idx in range(len(sources))]
    for batch_idx in range(deliveries):
        for stream_idx, input_dir in enumerate(input_dirs):
            staging_dir = folder / f"pending/{batch_idx}/{stream_idx}"
            for name in staging_dir.matches("*.parquet"):
                (staging_dir / name).move_to(input_dir / name)
        streams = job.watch(*map(str, input_dirs))
        job.start(*streams, state_partitions=state_partitions).awaitTermination()
    return job.result()


def _split_into_batches(
    source: ReplaySource, deliveries: int
) -> tuple[int, list[DataFrame]]:
    """Return the row count and one batch per equal-width arrival interval."""
    df = source.rows
    arrival = F.zeroifnull(source.arrival.cast("double"))
    [(row_count, earliest, latest)] = df.agg(
        F.count("*"), F.min(arrival), F.max(arrival)
    ).collect()
    interval = (
        (latest - earliest) / deliveries if row_count and latest > earliest else 1
    )
    batch_idx = F.least(
        F.floor((arrival - (earliest or 0)) / interval), F.lit(deliveries - 1)
    )
    return row_count, [df.filter(batch_idx == i) for i in range(deliveries)]
