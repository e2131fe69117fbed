"""Partitioning of arbitrarily large buckets into bounded tiles for all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.batches import get_rows_per_partition
from nudgeworks.operators.joins import skew_left_join

MIN_BLOCK_ROWS = 128


def partition_into_tiles(
    members: DataFrame,
    estimated_rows: int,
    max_block_rows: int,
    is_guest: Column | None = None,
) -> DataFrame:
    """Assign rows with `bucket` and `node` columns to tiles, then repartition and sort by `tile`.

    Each bucket is hashed into blocks, and every pair of blocks, including a block with itself,
    forms a tile. Each pair of members is therefore compared once, in the tile where one's `block`
    is the other's `partner`. Rows matching `is_guest` are probe-only: they get separate blocks and
    are not compared with each other. Buckets with nothing to compare are dropped. Row order within
    a tile is deterministic, so a retried task emits the same edges.
    """
    block_rows = get_rows_per_partition(
        members.sparkSession, estimated_rows, MIN_BLOCK_ROWS, max_block_rows
    )
    is_guest = F.lit(False) if is_guest is None else is_guest
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.ceil(F.count_if(~is_guest) / block_rows).alias("hosts"),
        F.ceil(F.count_if(is_guest) / block_rows).alias("guests"),
    )
    num_primary_blocks = F.col("hosts")
    num_probe_blocks = F.col("guests")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_guest, num_primary_blocks + F.pmod(node_hash, num_probe_blocks)
    ).otherwise(F.pmod(node_hash, num_primary_blocks))
    num_partners = F.when(is_guest, num_primary_blocks).otherwise(
        num_primary_blocks + num_probe_blocks
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        skew_left_join(
            members,
            bucket_sizes.filter("count > 1 AND hosts > 0"),
            ["bucket"],
            "count",
            ["node"],
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("tile", F.xxhash64("bucket", *block_pair))
        .drop("bucket", "hosts", "guests")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
