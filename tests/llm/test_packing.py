import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from nudgeworks.llm.packing import (
    CAPACITIES,
    best_fit_decreasing,
    pack_documents,
    pack_sequences,
)
from tests.llm.support import make_df, with_conflicting_columns

LENGTH_SCHEMA = "doc_id long, n_tokens long"
COSTS = {4: 6.0, 10: 10.0, 16: 20.0}


def test_best_fit_opens_cheapest_capacity_and_shrinks_underfilled_bins():
    # Size 13 needs capacity 16, capacity 10 is cheapest per token, and size 3 fills the first bin.
    assert best_fit_decreasing([13, 6, 5, 4, 3], COSTS) == [
        (0, 0, 16, 16),
        (1, 0, 10, 10),
        (2, 0, 5, 10),
        (1, 6, 10, 10),
        (0, 13, 16, 16),
    ]
    # Large bins are opened for their lower cost per token, then shrunk as no second chunk fits.
    assert [
        placement[3] for placement in best_fit_decreasing([6, 6, 6], {6: 9.0, 10: 10.0})
    ] == [6, 6, 6]


@given(st.lists(st.integers(1, 16), max_size=40))
def test_bin_assignment_matches_linear_search(sizes):
    sizes, free_space, expected_bins = sorted(sizes, reverse=True), [], []
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            candidates = [capacity for capacity in COSTS if capacity >= size]
            free_space.append(
                min(candidates, key=lambda c: COSTS[c] / min(c, sum(sizes[i:])))
            )
        expected_bins.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected_bins[-1]] -= size
    assert [
        placement[0] for placement in best_fit_decreasing(sizes, COSTS)
    ] == expected_bins


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(1)
    lengths = {n: 1 + int(rng.lognormvariate(6, 1.2)) for n in range(4000)} | {
        -1: 8192,
        -2: 10**6,
    }
    lengths_df = make_df(spark, lengths.items(), LENGTH_SCHEMA)
    result = sorted(pack_sequences(lengths_df, pool_pieces=1000).collect())
    assert result == sorted(
        pack_sequences(lengths_df.repartition(5), pool_pieces=1000).collect()
    )
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for row in result:
        assert (
            row.token_start == packed_tokens[row.doc_id] and row.token_start % 8192 == 0
        )
        packed_tokens[row.doc_id] += row.n_tokens
        sequences[row.sequence_id, row.sequence_tokens, row.capacity].append(row)
    assert packed_tokens == lengths and len(sequences) == len(
        {key[0] for key in sequences}
    )
    for (_, sequence_tokens, capacity), rows in sequences.items():
        offsets, sizes = zip(*sorted((row.offset, row.n_tokens) for row in rows))
        assert [*offsets, sequence_tokens] == [0, *accumulate(sizes)]
        assert capacity == min(c for c in CAPACITIES if c >= sequence_tokens)
    assert sum(lengths.values()) > 0.99 * sum(key[2] for key in sequences)


def test_handles_nulls_duplicates_and_non_positive_lengths(spark):
    rows = [(1, None), (2, 0), (3, -5), *[(2**62 + 1, 100)] * 2, (None, 100)]
    result = pack_sequences(
        with_conflicting_columns(make_df(spark, rows, LENGTH_SCHEMA), "pool")
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
        + [
            (doc_id, 0, 100, 0, 100 * i, 300, 512)
            for i, (doc_id, _) in enumerate(rows[3:])
        ]
    )


def test_pack_documents_adds_eos_token(spark):
    result = pack_documents(make_df(spark, [(1, None), (2, ""), (3, "the")])).collect()
    assert {row.doc_id: row.n_tokens for row in result} == {1: 1, 2: 1, 3: 2}
