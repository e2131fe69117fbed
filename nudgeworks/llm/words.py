"""Dictionary-encode texts as word ids, so that each distinct word is processed only once."""

from collections.abc import Callable, Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_BYTES = 128


class TokenizedTexts(NamedTuple):
    """Word occurrences, each with a `vocabulary` index (`ids`) and source text index (`owners`)."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def tokenize_texts(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> TokenizedTexts:
    """Split texts on whitespace, using `normalize` to map each token to space-separated words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    normalized = pc.ascii_split_whitespace(normalize(encoded_tokens.dictionary))
    encoded_words = normalized.flatten().dictionary_encode()
    ids_per_token = pa.ListArray.from_arrays(
        normalized.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    text_indices = (
        pc.list_parent_indices(tokens)
        .take(pc.list_parent_indices(ids_per_token))
        .to_numpy()
    )
    word_ids = ids_per_token.flatten().to_numpy()
    is_word = (pc.binary_length(encoded_words.dictionary).to_numpy() > 0)[word_ids]
    return TokenizedTexts(
        encoded_words.dictionary, word_ids[is_word], text_indices[is_word]
    )


class WordCache:
    """A cache of one computed value per word, cleared once it exceeds `MAX_CACHE_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], Iterable[float]]):
        self._compute = compute
        self._known: dict[str, float] = {}
        self._bytes = 0

    def __call__(self, vocabulary: pa.Array) -> np.ndarray:
        if self._bytes > MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        words = vocabulary.to_numpy(zero_copy_only=False)
        values = np.fromiter(
            map(self._known.get, words, repeat(np.nan)), float, len(words)
        )
        is_cache_miss = np.isnan(values)
        uncached_words = words[is_cache_miss].tolist()
        values[is_cache_miss] = computed = list(self._compute(uncached_words))
        self._known.update(zip(uncached_words, computed))
        self._bytes += sum(map(len, uncached_words)) + _CACHE_ENTRY_BYTES * len(
            uncached_words
        )
        return values


class CsrMatrix(NamedTuple):
    """A compressed sparse row weight matrix; row r is stored at starts[r]:starts[r + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        order = np.argsort(rows, kind="stable")
        return cls(
            np.r_[0, np.cumsum(np.bincount(rows))], columns[order], values[order], width
        )

    def sums(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
    ):
        """Sum the weighted `rows` by `group_ids` into a dense matrix with `num_groups` rows."""
        row_lengths = self.starts[rows + 1] - self.starts[rows]
        entry_indices = np.repeat(
            self.starts[rows + 1] - np.cumsum(row_lengths), row_lengths
        )
        entry_indices += np.arange(len(entry_indices))
        output_indices = (
            np.repeat(group_ids * self.width, row_lengths) + self.columns[entry_indices]
        )
        weighted_values = np.repeat(weights, row_lengths) * self.values[entry_indices]
        totals = np.bincount(
            output_indices, weighted_values, num_groups * self.width
        ).astype(float, copy=False)
        return totals.reshape(num_groups, self.width)
