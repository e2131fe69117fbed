"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Only documents
that exceed the maximum sequence length are split (Ding et al., 2024).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.token_counts import ENCODED, count_tokens
from nudgeworks.session import materialize, ship_package

CAPACITIES = (512, 1024, 2048, 4096, 8192)
_OUTPUT_COLUMNS = (
    "doc_id token_start n_tokens sequence_id offset sequence_tokens capacity".split()
)
_LONGEST_FIRST = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("token_start", "ascending"),
]


def training_cost(capacity: int) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead, length and quadratic attention cost."""
    return 128 + capacity + capacity**2 / 32_768


def pack_documents(
    docs: DataFrame, model_path: str | None = None, **options
) -> DataFrame:
    """Run `pack_sequences` on each text's SentencePiece token count plus one EOS token.

    A null or empty text produces a chunk containing only the EOS token.
    """
    token_counts = count_tokens(docs.select("doc_id", "text"), model_path, [ENCODED])
    return pack_sequences(
        token_counts.withColumn("n_tokens", F.col(ENCODED) + 1), **options
    )


def pack_sequences(
    lengths: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack documents, given as `doc_id` and `n_tokens`, and return one row per chunk.

    Each chunk holds `n_tokens` tokens starting at `token_start` in its document. It is placed at
    `offset` in `sequence_id`, which holds `sequence_tokens` in total and is padded to `capacity`.
    Documents exceeding the largest capacity are split into chunks of that size plus a remainder.

    Chunks are hash-partitioned into pools of about `pool_pieces`, and each pool is packed with
    `best_fit_decreasing`. Larger inputs produce more pools rather than larger ones, and pool
    assignment is independent of the input partitioning and the cluster.

    A document with a null, zero or negative length gets one row with zero tokens and a null
    sequence. Duplicate rows and rows with a null id are each packed; ties in length are broken by
    `doc_id` and `token_start`. Empty input returns no rows. Other columns are ignored.
    """
    if not capacities or min(*capacities, pool_pieces) < 1:
        raise ValueError("Capacities and the pool size must be positive")
    ship_package(lengths.sparkSession)
    costs = {capacity: cost(capacity) for capacity in capacities}
    max_capacity = max(capacities)
    starts_expr = f"explode(sequence(0L, greatest(length - 1, 0), {max_capacity}L))"
    chunks = materialize(
        lengths.selectExpr(
            "bigint(doc_id) AS doc_id", "greatest(bigint(n_tokens), 0) AS length"
        )
        .selectExpr("*", f"{starts_expr} AS token_start")
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(length - token_start, {max_capacity}) AS n_tokens",
        )
        .groupBy("doc_id", "token_start", "n_tokens")
        .count()
    )
    num_pools = max(
        1, math.ceil((chunks.agg(F.sum("count")).first()[0] or 0) / pool_pieces)
    )
    # Salt duplicate rows with a copy number to spread them across pools.
    chunks = chunks.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    pool_id = F.pmod(
        F.xxhash64("doc_id", "token_start", "n_tokens", "copy"), F.lit(num_pools)
    )
    chunks = chunks.withColumn("pool", pool_id).drop("count", "copy")

    def pack_pool(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        rows = rows.drop_columns("pool").sort_by(_LONGEST_FIRST)
        bin_ids, *placement_cols = np.array(
            best_fit_decreasing(rows["n_tokens"].to_pylist(), costs)
        ).T
        return pa.table(
            [*rows.columns, bin_ids * num_pools + pool_id, *placement_cols],
            _OUTPUT_COLUMNS,
        )

    schema = ", ".join(f"{name} long" for name in _OUTPUT_COLUMNS)
    packed = (
        chunks.filter("n_tokens > 0").groupBy("pool").applyInArrow(pack_pool, schema)
    )
    return packed.unionByName(
        chunks.filter("n_tokens = 0").drop("pool"), allowMissingColumns=True
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int, int]]:
    """Return (bin id, offset, bin load, bin capacity) for each item in `sizes`.

    `sizes` must be sorted in descending order. Each item goes into the open bin, of any capacity,
    that would have the least space left. If it fits in none, a new bin is opened with the lowest
    cost per remaining token it could hold. Finally, each bin is resized to the cheapest capacity
    that fits its load.
    """
    open_bins: list[tuple[int, int]] = []
    loads, placements, remaining_tokens = [], [], sum(sizes)
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            _, free_space = min(
                (cost / min(c, remaining_tokens), c)
                for c, cost in costs.items()
                if c >= size
            )
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        remaining_tokens -= size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= load)[1] for load in loads
    ]
    return [
        (bin_id, offset, loads[bin_id], capacities[bin_id])
        for bin_id, offset in placements
    ]
