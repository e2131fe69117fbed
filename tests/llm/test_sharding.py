from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nudgeworks.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import make_df, has_clashing_columns, with_conflicting_columns


@given(st.integers(0, 1100), st.integers(-(2**63), 2**64))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    positions = permutation.place_of(np.arange(size))
    assert (
        sorted(positions) == permutation.row_at(positions).tolist() == list(range(size))
    )


def test_permutation_is_uncorrelated_and_needs_no_lookup_table():
    indices = np.arange(50_000)
    positions, other_positions = (
        Permutation(len(indices), seed).place_of(indices) for seed in (1, 2)
    )
    for a, b in [
        (indices, positions),
        (positions[1:], positions[:-1]),
        (positions, other_positions),
    ]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.02
    large_permutation = Permutation(10**15, 1)
    assert large_permutation.row_at(
        large_permutation.place_of([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]


def test_edge_case_rows_follow_permutation_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (None, None),
        (None, "a"),
        (-7, ""),
        (3, "a"),
        (3, "b"),
        (3, "b"),
        (4, "x" * 3_000_000),
    ]
    rows += [(n * n, "copy") for n in range(3, 100)]
    rows = list(
        map(tuple, make_df(spark, rows).orderBy("doc_id", F.xxhash64("text")).collect())
    )
    positions = Permutation(len(rows), 42).place_of(np.arange(len(rows)))
    expected = Counter(
        (*row, position % 24, position // 24) for row, position in zip(rows, positions)
    )
    docs = with_conflicting_columns(
        make_df(spark, rows[::-1]), "shard", "slot", "position"
    )
    for input_df in (docs, docs.repartition(7)):
        result = assign_shards(input_df, 24).collect()
        assert Counter((*row[:2], row.shard, row.slot) for row in result) == expected
        assert all(
            has_clashing_columns(row) and row.position == "mine" for row in result
        )


def test_document_file_and_row_offset_can_be_computed_from_permutation(spark, tmp_path):
    docs = make_df(spark, [(n, f"text {n}") for n in range(100)])
    write_shards(assign_shards(docs, 3, seed=7), str(tmp_path / "shards"), file_rows=10)
    for doc_id, position in enumerate(Permutation(100, 7).place_of(np.arange(100))):
        slot, shard = divmod(position, 3)
        [file] = tmp_path.glob(f"shards/shard={shard}/run={slot // 10}/*.parquet")
        assert (
            pq.ParquetFile(file).read()["text"][slot % 10].as_py() == f"text {doc_id}"
        )
