"""Deterministic shuffling and sharding using a Feistel permutation of row numbers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.documents import unique_column_name
from nudgeworks.operators.joins import broadcast_or_skew_join
from nudgeworks.operators.ranking import with_position
from nudgeworks.session import materialize, ship_package

FEISTEL_ROUNDS = 8


class Permutation:
    """A seeded permutation of [0, `size`) that needs no lookup table (Black and Rogaway, 2002).

    A Feistel network permutes the integers below the next power of four. Cycle walking reapplies
    the network until the result is in range, which takes under four steps on average.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        seeds = np.full(FEISTEL_ROUNDS, seed % (1 << 64), np.uint64)
        self._keys = _splitmix64_finalize(
            _splitmix64_finalize(seeds)
            + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def place_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (`slot * shards + shard`) back to row numbers."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        mask = (1 << self._half_bits) - 1
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (_splitmix64_finalize(right ^ key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Rows are numbered in `doc_id` order, scanning only that column. A row that `Permutation` maps
    to position p gets shard p mod `shards` and slot p div `shards`. Shard sizes therefore differ
    by at most one row, and the assignment depends only on the ids and the seed.

    Every row gets a unique position, even if its text is null, empty, very long or duplicated.
    Null ids sort first. Rows with duplicate or null ids are ordered by a hash of their text and
    numbered across as many tasks as needed. Empty input produces empty output. Other columns pass
    through, except `shard` and `slot`, which are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(docs.sparkSession)
    id_ranges = materialize(
        _with_sort_position(docs.select("doc_id"), "doc_id")
        .groupBy(_key())
        .agg(F.min("position").alias("number"), F.count("*").alias("rows"))
    )
    num_rows, num_distinct_ids = id_ranges.agg(
        F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")
    ).first()
    permutation = Permutation(num_rows, seed)
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "place")
    if num_rows == num_distinct_ids:
        numbered = docs.withColumn(key_col, _key()).join(
            id_ranges.drop("rows").toDF(key_col, position_col), key_col, "left"
        )
    else:
        numbered = _number_rows_with_duplicate_ids(docs, id_ranges).select(
            "row.*", F.col("number").alias(position_col)
        )

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.place_of(row_numbers.to_numpy()))

    return (
        numbered.withColumn(position_col, permute_row_numbers(position_col))
        .withColumn("shard", F.expr(f"int({position_col} % {shards})"))
        .withColumn("slot", F.expr(f"{position_col} div {shards}"))
        .drop(key_col, position_col)
    )


def write_shards(sharded: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write Parquet to a new directory, partitioned as `shard=S/run=R/` and sorted by slot.

    Run R is a single file starting at slot R * `file_rows`, so each shard is written in parallel
    and readers can compute the file and row of any slot. An existing `run` column is replaced.
    """
    runs = sharded.withColumn("run", F.expr(f"slot div {file_rows}")).repartition(
        "shard", "run"
    )
    runs.sortWithinPartitions("shard", "run", "slot").write.parquet(
        path, partitionBy=["shard", "run"]
    )


def _key() -> Column:
    """Wrap `doc_id` in a struct to make a null-safe join key."""
    return F.struct("doc_id").alias("key")


def _with_sort_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`, breaking ties by input partition so equal rows can span range partitions."""
    return with_position(
        df.withColumn("origin", F.spark_partition_id()), [*order_by, "origin"]
    )


def _number_rows_with_duplicate_ids(docs: DataFrame, id_ranges: DataFrame) -> DataFrame:
    """Give each `row` a unique `number`, counting up from the first row number for its id."""
    rows = docs.select(_key(), F.struct("*").alias("row"))
    rows = broadcast_or_skew_join(
        rows, id_ranges.filter("rows > 1"), ["key"], "rows", ["key"]
    )
    unique_rows = rows.filter("number IS NULL").drop("number").join(id_ranges, "key")
    duplicate_rows = _with_sort_position(
        rows.filter("number IS NOT NULL"), "number", F.xxhash64("row.text")
    )
    group_starts = duplicate_rows.groupBy("key").agg(
        F.min("position").alias("start"), F.count("*").alias("n")
    )
    duplicate_rows = broadcast_or_skew_join(
        duplicate_rows, group_starts, ["key"], "n", ["position"]
    )
    return unique_rows.select("row", "number").union(
        duplicate_rows.selectExpr("row", "number + position - start")
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published shifts and multipliers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
