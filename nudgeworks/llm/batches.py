"""Batching and sampling helpers that limit memory use per Python worker, task or model fit."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 1024 * 1024


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last run."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, starts, len(values)] if len(values) else np.zeros(1, int)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return contiguous slices of whole texts, each exceeding `SLICE_BYTES` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    bounds = find_run_boundaries((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group is split across batches."""
    pending = []
    for batch in batches:
        last_group_start = int(find_run_boundaries(batch[key].to_numpy())[-2:][0])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def get_rows_per_partition(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the average rows per shuffle partition, clamped between `min_rows` and `max_rows`.

    Callers split groups that exceed this size.
    """
    return min(
        max_rows,
        max(min_rows, row_count // int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of `row_count` rows by hashing `key`, independent of partitioning."""
    key_hash = F.xxhash64(key)
    # Prefilter so that the final task does not receive `limit` rows from every partition.
    return (
        df.filter(F.pmod(key_hash, F.lit(max(row_count, 1))) < 2 * limit)
        .orderBy(key_hash)
        .limit(limit)
    )
