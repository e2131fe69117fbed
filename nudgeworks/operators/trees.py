"""Vectorized inference for saved decision tree ensembles."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgeworks.errors import JobError
from nudgeworks.functions.numbers import quote_identifier

_LEAVES_PER_WORD = 64
# Lookup table size is quadratic in its number of 64-bit words, so large models use several tables.
_WORDS_PER_TABLE = 256
# Rows are scored in chunks that fit in the CPU cache.
_ROWS_PER_CHUNK = 256


class Node(NamedTuple):
    """A leaf, or a split that goes to index `below` if `feature` < `threshold`, else to `above`."""

    feature: str | None = None
    threshold: float | None = None
    below: int | None = None
    above: int | None = None
    leaf: float | None = None


class _Leaf(NamedTuple):
    """A leaf's value and, for each split feature, the interval [low, high) that reaches it."""

    value: float
    ranges: dict[str, tuple[float, float]]

    def range_of(self, feature: str) -> tuple[float, float]:
        return self.ranges.get(feature, (-math.inf, math.inf))


@dataclass(frozen=True)
class TreeEnsemble:
    """A model whose log-odds are `base_margin` plus the value of the leaf reached in each tree."""

    base_margin: float
    trees: Sequence[Sequence[Node]]
    # All columns the model was trained on, if known.
    fitted_on: tuple[str, ...] = ()

    @cached_property
    def inputs(self) -> list[str]:
        """The sorted names of the features used in at least one split."""
        return sorted({node.feature for tree in self.trees for node in tree} - {None})

    def probability(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the probability of class 1 from the input columns, applying any `overrides`.

        Thousands of splits are too many for Spark to plan and compile as one expression, so the
        trees are evaluated on Arrow batches. Only the input columns leave the JVM.
        """
        if not self.inputs:
            margin = self.base_margin + sum(tree[0].leaf for tree in self.trees)
            return 1 / (1 + F.exp(F.lit(-margin)))
        columns = {name: F.col(quote_identifier(name)) for name in self.inputs} | dict(
            overrides or {}
        )
        return self._function(*(columns[name] for name in self.inputs))

    @cached_property
    def _function(self):
        """The scoring UDF. It captures only arrays, so executors need not import this package.

        Instead of traversing the trees, it looks up a bitmask of reachable leaves for each feature
        value. ANDing the masks leaves one bit per tree, its exit leaf (based on Lucchese et al.,
        "QuickScorer", SIGIR 2015).
        """
        words = [
            word
            for tree in self.trees
            for word in _iter_chunks(_get_reachable_leaves(tree), _LEAVES_PER_WORD)
        ]
        tables = [
            _build_lookup_table(chunk, self.inputs)
            for chunk in _iter_chunks(words, _WORDS_PER_TABLE)
        ]
        base_margin = self.base_margin

        def purchase_probability(*columns: pa.Array) -> pa.Array:
            inputs = [
                np.asarray(column.cast("double", safe=False)) for column in columns
            ]
            margin = np.full(len(inputs[0]), float(base_margin))
            for lookups, leaf_values in tables:
                bins = [
                    np.searchsorted(thresholds, x, "right")
                    for (thresholds, _), x in zip(lookups, inputs)
                ]
                word_offsets = np.arange(0, leaf_values.size, leaf_values.shape[1])
                for start in range(0, len(margin), _ROWS_PER_CHUNK):
                    rows = slice(start, start + _ROWS_PER_CHUNK)
                    leaf_masks = (
                        masks[bin_ids[rows]]
                        for (_, masks), bin_ids in zip(lookups, bins)
                    )
                    bit_indices = np.bitwise_count(
                        reduce(iand, leaf_masks) - np.uint64(1)
                    )
                    margin[rows] += leaf_values.take(word_offsets + bit_indices).sum(
                        axis=1
                    )
            with np.errstate(over="ignore"):
                return pa.array(1 / (1 + np.exp(-margin)))

        return F.arrow_udf(purchase_probability, "double")


def _iter_chunks(items: Sequence, size: int) -> Iterator[Sequence]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _get_reachable_leaves(tree: Sequence[Node]) -> list[_Leaf]:
    """Return the leaves that at least one input can reach."""
    leaves, stack = [], [(0, 0, _Leaf(0.0, {}))]
    while stack:
        node_index, depth, path = stack.pop()
        node = tree[node_index]
        if node.feature is None:
            leaves.append(_Leaf(node.leaf, path.ranges))
            continue
        if depth >= len(tree):
            raise JobError("A tree of the model leads in a circle")
        low, high = path.range_of(node.feature)
        below = (low, min(high, node.threshold))
        above = (max(low, node.threshold), high)
        for child, bounds in ((node.below, below), (node.above, above)):
            if bounds[0] < bounds[1]:
                stack.append(
                    (child, depth + 1, _Leaf(0.0, path.ranges | {node.feature: bounds}))
                )
    return leaves


def _build_lookup_table(
    words: Sequence[Sequence[_Leaf]], features: Sequence[str]
) -> tuple:
    """Return each feature's thresholds and per-bin leaf bitmasks, along with the leaf values."""
    leaves = [leaf for word in words for leaf in word]
    word_indices, bit_indices = np.array(
        [(i, bit) for i, word in enumerate(words) for bit in range(len(word))]
    ).T
    leaf_bits = np.uint64(1) << bit_indices.astype(np.uint64)
    # A word with no bit set adds 0: it belongs to a large tree whose exit leaf is in another word.
    leaf_values = np.zeros((len(words), _LEAVES_PER_WORD + 1))
    leaf_values[word_indices, bit_indices] = [leaf.value for leaf in leaves]

    lookups = []
    for feature in features:
        ranges = np.array([leaf.range_of(feature) for leaf in leaves])
        edges = np.unique(ranges)
        # Toggle each leaf's bit on at its lower bound and off at its upper bound.
        toggles = np.zeros((len(edges), len(words)), np.uint64)
        for bounds in ranges.T:
            np.bitwise_xor.at(
                toggles, (np.searchsorted(edges, bounds), word_indices), leaf_bits
            )
        lookups.append((edges[1:-1], np.bitwise_xor.accumulate(toggles)))
    return lookups, leaf_values
