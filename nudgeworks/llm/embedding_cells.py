"""Near-duplicate embedding detection within spherical k-means cells (Abbas et al., 2023)."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.batches import bounded_sample, find_run_boundaries, rebatch_by_key
from nudgeworks.llm.graph import union_find, with_component_representatives
from nudgeworks.llm.tiles import partition_into_tiles
from nudgeworks.operators.joins import skew_left_join
from nudgeworks.session import materialize, ship_package

FIT_ROUNDS = 10
_ROWS_AT_ONCE = 512
# Maximum number of values in a block of vectors, and in the product of two blocks.
_VALUES_AT_ONCE = 1 << 20
_ROUNDING = 1e-7


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    max_cells: int = 4096,
    max_fit_values: int = 4_000_000,
    reach: float = 1.0,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if the cosine similarity of their `embedding`s, in double precision, is at
    least `threshold` and they match on the `within` column, if given. `n_links` counts direct
    links. `component_id` is the smallest id in the connected component; that vector is kept.

    Centroids are fitted on a sample of at most `max_fit_values` values. Each vector's primary cell
    is that of its nearest centroid, and it is replicated to every cell whose boundary is within
    half the maximum link distance. At least one vector of each linked pair is therefore present in
    the other's primary cell, so the partitioning affects only the cost, never the result. A `reach`
    below 1 shrinks the replication margin, trading recall for speed. Identical vectors are
    deduplicated before comparison, and large cells are multiplied in tiles that emit link counts
    and a spanning forest instead of pairs.

    Rows are kept without links if the vector is null, empty or zero or has a null or non-finite
    element, or if the id or `within` value is null. Vectors of different dimensions are never
    linked. Duplicate rows are linked to each other and get the same result. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The cosine threshold must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    scope = F.col(within) if within else F.lit(0)
    rows = embeddings.select("vec_id", "embedding", scope.alias("scope"))
    is_valid = F.expr(
        "vec_id IS NOT NULL AND scope IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "scope", "embedding") for seed in range(2))
    )
    vectors = materialize(
        rows.filter(is_valid)
        .groupBy("scope", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns({"digest": digest, "node": F.monotonically_increasing_id()})
    )
    edges = materialize(
        _compare_in_cells(vectors, threshold, max_cells, max_fit_values, reach)
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = vectors.join(degrees, "node", "left").selectExpr(
        "node",
        "first",
        "digest",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    nodes = with_component_representatives(
        nodes, edges.select("node", "parent"), "first"
    ).drop("node", "first")
    members = rows.select("vec_id", F.when(is_valid, digest).alias("digest"))
    return skew_left_join(
        members, materialize(nodes), ["digest"], "copies", ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(leader = vec_id, true) AS kept",
    )


def spherical_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` unit centroids to pre-shuffled unit `points`, dropping empty clusters."""
    centres = points[:count]
    for _ in range(FIT_ROUNDS):
        sums = np.zeros_like(centres)
        for start in range(0, len(points), _ROWS_AT_ONCE):
            batch = points[start : start + _ROWS_AT_ONCE]
            np.add.at(sums, (batch @ centres.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centres = sums[norms > 0] / norms[norms > 0, None]
    return centres


def _compare_in_cells(
    vectors: DataFrame,
    threshold: float,
    max_cells: int,
    max_fit_values: int,
    reach: float,
) -> DataFrame:
    """Return a (node, parent, links) row for each tile in which a vector has links."""
    schema = "node long, parent long, links long"
    group_sizes = vectors.groupBy("scope", F.size("embedding").alias("width")).count()
    count, largest_group = group_sizes.select(
        F.sum("count"), F.max(F.struct("count", "width"))
    ).first()
    if not count:
        return vectors.selectExpr("node", "node AS parent", "copies AS links")
    max_group_size, dim = largest_group
    fit_vectors = vectors.filter(F.size("embedding") == dim).select("embedding")
    sample = bounded_sample(
        fit_vectors, "embedding", fit_vectors.count(), max(max_fit_values // dim, 16)
    )
    points = _to_unit_vectors(sample.toArrow()["embedding"].combine_chunks(), dim)
    # Assignment cost scales with the number of cells, and comparison cost with their size.
    centres = spherical_kmeans(
        points, min(max_cells, 2 + math.isqrt(max_group_size) // 4)
    )
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(
        _deduplicate_centroids(centres, threshold)
    )
    margin = reach * math.sqrt(2 - 2 * threshold) / 2

    @F.arrow_udf("array<int>")
    def assign_cells_udf(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), _ROWS_AT_ONCE)
        chunks = [
            _assign_cells(batch[i : i + _ROWS_AT_ONCE], broadcast_centres.value, margin)
            for i in starts
        ]
        return pa.concat_arrays(chunks)

    projected = vectors.select("node", "copies", "scope", "embedding")
    members = (
        materialize(projected.withColumn("cells", assign_cells_udf("embedding")))
        .withColumn("cell", F.explode("cells"))
        .withColumn("bucket", F.xxhash64("scope", F.size("embedding"), "cell"))
        .drop("scope")
    )
    is_replica = F.col("cell") != F.col("cells")[0]
    tiles = partition_into_tiles(
        members, count, max(1, _VALUES_AT_ONCE // dim), is_guest=is_replica
    )
    return tiles.mapInArrow(partial(_compare_tiles, threshold=threshold), schema)


def _deduplicate_centroids(centres: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate centroids, since nearby vectors would be replicated to all of them."""
    return centres[
        [(centres[:i] @ centre < threshold).all() for i, centre in enumerate(centres)]
    ]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of doubles.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    values = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalize vectors, then pad or truncate them to `dim`, which never increases a distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    points = np.zeros((len(vectors), dim))
    for length in np.unique(lengths):
        values = _to_scaled_matrix(vectors.filter(lengths == length))
        normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
        points[lengths == length, :length] = normalized[:, :dim]
    return points


def _assign_cells(vectors: pa.Array, centres: np.ndarray, margin: float) -> pa.Array:
    """Return each vector's primary cell, followed by cells whose boundary is within `margin`."""
    similarities = _to_unit_vectors(vectors, centres.shape[1]) @ centres.T
    primary_cells = similarities.argmax(axis=1)
    centre_distances = np.sqrt(
        np.maximum(2 - 2 * centres[primary_cells] @ centres.T, 0)
    )
    in_margin = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= margin * centre_distances + _ROUNDING
    )
    rows, cells = np.nonzero(in_margin)
    cells = cells[np.lexsort((cells != primary_cells[rows], rows))].astype(np.int32)
    return pa.ListArray.from_arrays(find_run_boundaries(rows).astype(np.int32), cells)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        bounds = pairwise(find_run_boundaries(tiles["tile"].to_numpy()).tolist())
        yield pa.concat_batches(
            [_find_tile_edges(tiles[start:end], threshold) for start, end in bounds]
        )


def _find_tile_edges(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return link counts and spanning-forest edges for one tile.

    Vectors whose primary cell is the tile's cell are compared with all vectors in the tile.
    """
    cell = tile["cell"][0].as_py()
    primary_cells = pc.list_element(tile["cells"], 0).to_numpy()
    nodes, copies, blocks, partners = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "partner")
    )
    row_indices = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["cells"]).to_numpy()
    )
    membership_keys = np.sort(row_indices << 32 | tile["cells"].flatten().to_numpy())
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_similar_pairs(
        _to_scaled_matrix(tile["embedding"]), primary_cells == cell, threshold
    ):
        # Count a pair replicated to each other's cells only once, in the cell with the lower id.
        reverse_keys = left << 32 | primary_cells[right]
        is_mutual = (
            membership_keys.take(
                np.searchsorted(membership_keys, reverse_keys), mode="clip"
            )
            == reverse_keys
        )
        should_count = np.where(
            primary_cells[right] == cell,
            left < right,
            (cell < primary_cells[right]) | ~is_mutual,
        )
        should_count &= partners[left] == blocks[right]
        left = left[should_count]
        right = right[should_count]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_find(roots, left, right)
    edges = pa.record_batch(
        {"node": nodes, "parent": nodes[roots], "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _find_similar_pairs(
    values: np.ndarray, query_mask: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query row, any row) index pairs with cosine similarity of at least `threshold`.

    Query rows are batched to bound the size of each matrix product.
    """
    norms = np.linalg.norm(values, axis=1)
    query_rows = np.flatnonzero(query_mask)
    batch_size = max(1, _VALUES_AT_ONCE // len(values))
    for rows in np.split(query_rows, range(batch_size, len(query_rows), batch_size)):
        cosines = values[rows] @ values.T / np.outer(norms[rows], norms)
        left, right = np.nonzero(cosines >= threshold)
        yield rows[left], right
