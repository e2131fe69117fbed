import random
import re
from itertools import combinations
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from nudgeworks.llm import simhash
from nudgeworks.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    reference_connected_components,
    with_conflicting_columns,
    words,
)

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1)) if tokens]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    bit_diffs = {
        (a, b): (fingerprints[a] ^ fingerprints[b]) & ALL_BITS
        for a, b in combinations(fingerprints, 2)
    }
    return [
        pair for pair, bits in bit_diffs.items() if bits.bit_count() <= max_distance
    ]


def test_fingerprints_and_clusters_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "a b c d",
        "É é x\x1cy",
        "é é x\x1cy",
    ]
    texts.append(" ".join(words(rng, 70_000)))
    for _ in range(6):
        tokens = words(rng, 400)
        for _ in range(8):
            tokens[rng.randrange(400)] = "changed"
            texts.append(" ".join(tokens))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 10 < len(set(expected.values())) < 40
    result = cluster_by_simhash(make_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.fingerprint & ALL_BITS for row in result} == fingerprints
    assert {row.doc_id: row.component_id for row in result} == expected
    assert {row.doc_id for row in result if row.kept} == set(expected.values())


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 3))
def test_near_duplicate_fingerprints_always_share_a_blocking_key(
    flipped_bits, key_blocks
):
    bit_diff = sum(1 << bit for bit in flipped_bits)
    assert any(
        not bit_diff & mask for mask in block_masks(len(flipped_bits), key_blocks)
    )


@pytest.mark.parametrize("distance, key_blocks", [(3, 3), (2, 1)])
def test_tiling_dense_blocks_preserves_connected_components(
    spark, as_if_large, distance, key_blocks
):
    rng = random.Random(2)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 6)))
        for _ in range(250)
    )
    fingerprints = {
        node: node for node in (-12345678987654321 ^ mask for mask in flip_masks)
    }
    with mock.patch.object(simhash, "MAX_BLOCK_ROWS", 16):
        edges = find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), "node long"), distance, key_blocks
        ).collect()
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert (
        reference_connected_components(fingerprints, edges) == expected
        and len(set(expected.values())) > 1
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (None, "A B C"),
        (None, "alone"),
        (3, "other text"),
    ]
    docs = with_conflicting_columns(make_df(spark, [*rows, (8, None), (9, "")]))
    deduped_df = drop_near_duplicates(docs)
    result = deduped_df.collect()
    assert sorted((row[:2] for row in result), key=str) == sorted(
        [(3, "a b c"), (None, "alone"), (3, "other text"), (8, None)], key=str
    )
    assert deduped_df.columns == docs.columns and all(map(has_clashing_columns, result))
