"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku et al., 2007)."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nudgeworks.llm.batches import find_run_boundaries, rebatch_by_key
from nudgeworks.llm.documents import (
    DOCUMENT_KEYS,
    with_text_features,
    document_key_columns,
    unique_column_name,
)
from nudgeworks.llm.graph import EDGE_SCHEMA, union_find, with_component_representatives
from nudgeworks.llm.tiles import partition_into_tiles
from nudgeworks.operators.joins import skew_left_join
from nudgeworks.session import materialize

SEED = 42
MAX_BLOCK_ROWS = 1024
_SHINGLES_AT_ONCE = (1 << 16) - 1


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, `component_id` and `kept` flag.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it
    is set in more than half the XXH64 hashes of the text's shingles; a text shorter than a shingle
    counts as one shingle. Fingerprints are linked if their Hamming distance is at most
    `max_distance`. `component_id` is the smallest id in the connected component and identifies
    the document that is kept.

    Fingerprints are split into `max_distance + key_blocks` blocks, so near duplicates match
    exactly on at least `key_blocks` of them. Each such combination of blocks is a blocking key.
    No setting causes false negatives: more key blocks give more, but smaller, buckets. The
    defaults give twenty keys of about 32 bits. Identical fingerprints are deduplicated first,
    large buckets are compared in tiles, and each tile emits a spanning forest instead of all pairs.

    Null, empty and whitespace-only texts have fingerprint zero and are clustered like any other.
    Duplicate rows get the same result. Null ids sort last, so `component_id` is null only if all
    ids in the cluster are null. Other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, max_distance, key_blocks).drop(
        "document"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Keep one full row per `cluster_by_simhash` cluster, also dropping exact duplicates."""
    clusters = _cluster_documents(docs, shingle_words, max_distance, key_blocks)
    row_number_col, *join_keys = (
        unique_column_name(docs, name) for name in ("copy", *DOCUMENT_KEYS)
    )
    representatives = (
        clusters.filter("kept")
        .select("document.*")
        .select(*DOCUMENT_KEYS)
        .toDF(*join_keys)
        .distinct()
    )
    # Each input partition emits only one copy of a duplicate row. The window and join share keys,
    # so the texts are shuffled once. Avoid a semi join, which Spark would push below the window.
    return (
        docs.withColumns(dict(zip(join_keys, document_key_columns())))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id")),
        )
        .filter(F.col(row_number_col) == 1)
        .join(representatives, join_keys)
        .drop(row_number_col, *join_keys)
    )


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that any near-duplicate pair matches under at least one."""
    num_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(64), num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, key_blocks: int
) -> DataFrame:
    """Return edges spanning each near-duplicate cluster of the distinct fingerprints in `node`."""
    masks = [F.lit(mask).cast("long") for mask in block_masks(max_distance, key_blocks)]
    blocking_keys = F.array(
        *(F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    members = nodes.select("node", F.explode(blocking_keys).alias("bucket"))
    tiles = partition_into_tiles(
        members, nodes.count() * len(masks), MAX_BLOCK_ROWS
    ).select("tile", "node")
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), EDGE_SCHEMA
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, key_blocks: int
) -> DataFrame:
    if min(shingle_words, key_blocks) < 1 or not 0 <= max_distance <= 64 - key_blocks:
        raise ValueError(
            "A shingle needs a word, a key a block, and each block one of 64 bits"
        )
    texts = docs.select(
        F.struct(*document_key_columns(), "doc_id").alias("document"), "text"
    )
    fingerprints = with_text_features(
        texts, partial(_compute_fingerprints, size=shingle_words), "node long"
    )
    fingerprints = materialize(fingerprints.drop("text"))
    nodes = fingerprints.groupBy("node").agg(
        F.min("document").alias("first"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes)
    representatives = with_component_representatives(
        nodes, find_near_duplicate_edges(nodes, max_distance, key_blocks), "first"
    )
    return skew_left_join(
        fingerprints,
        materialize(representatives.drop("first")),
        ["node"],
        "rows",
        ["document"],
    ).select(
        "document",
        "document.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("kept"),
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> list[np.ndarray]:
    fingerprints = b"".join(
        _compute_fingerprint(text, size) for text in texts.cast(pa.binary()).to_pylist()
    )
    return [np.frombuffer(fingerprints, "<i8")]


def _compute_fingerprint(text: bytes, size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile by increasing row offset and yield spanning forest edges."""
    for tiles in rebatch_by_key(batches, "tile"):
        nodes = tiles["node"].to_numpy()
        bounds = find_run_boundaries(tiles["tile"].to_numpy())
        bits = nodes.view(np.uint64)
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        roots = rows = np.arange(len(nodes))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < tile_ends[rows]]
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            roots = union_find(roots, matches, matches + offset)
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )
