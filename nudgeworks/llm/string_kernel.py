"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002)."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np

from nudgeworks.llm.words import CsrMatrix

# A subsequence has three characters and skips at most MAX_GAPS; each skip decays its weight.
DECAY = 0.7
MAX_GAPS = 3
# Cosine similarity is raised to this power so that weak matches do not accumulate.
DEGREE = 3
_WORDS_PER_BATCH = 1024
_CODE_POINT_BITS = 21


class Landmarks:
    """Landmark words for a Nyström approximation of the kernel (Williams and Seeger, 2001)."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        batches = [
            (rows[word_indices], *rest)
            for rows, word_indices, *rest in _subsequence_vectors(self.words)
        ]
        columns, keys, weights = map(np.concatenate, zip(*batches))
        self._keys, rows = np.unique(keys, return_inverse=True)
        self._weights = CsrMatrix.of(rows, columns, weights, len(self.words))

    def project(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix between `words` and the landmarks by a vector or matrix."""
        result = np.zeros((len(words), *projection.shape[1:]))
        for rows, word_indices, keys, weights in _subsequence_vectors(words):
            key_indices = np.searchsorted(self._keys, keys).clip(
                max=len(self._keys) - 1
            )
            is_match = self._keys[key_indices] == keys
            cosines = self._weights.sums(
                key_indices[is_match],
                weights[is_match],
                word_indices[is_match],
                len(rows),
            )
            kernel = cosines.copy()
            for _ in range(DEGREE - 1):
                kernel *= cosines
            result[rows] = kernel @ projection
        return result

    def whitening(self) -> np.ndarray:
        """Return the projection matrix for features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )


def _subsequence_vectors(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse unit vectors for batches of equal-length words, space-padded on both sides.

    Each batch holds its indices into `words`, followed by the batch-local word index, subsequence
    key and weight of every nonzero entry.
    """
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        (first, second, third), decays = _subsequence_patterns(length + 2)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(_WORDS_PER_BATCH, len(same_length_rows), _WORDS_PER_BATCH),
        ):
            encoded = "".join([f" {words[row]} " for row in rows.tolist()]).encode(
                "utf-32-le"
            )
            code_points = (
                np.frombuffer(encoded, "<u4").astype(np.int64).reshape(len(rows), -1)
            )
            keys = (
                code_points[:, first] << _CODE_POINT_BITS | code_points[:, second]
            ) << _CODE_POINT_BITS
            keys = np.ascontiguousarray(keys | code_points[:, third])
            order = keys.argsort(axis=1)
            keys = np.take_along_axis(keys, order, axis=1)
            is_new_key = np.ones(keys.shape, bool)
            is_new_key[:, 1:] = keys[:, 1:] != keys[:, :-1]
            starts = np.flatnonzero(is_new_key)
            word_indices = starts // len(decays)
            weights = np.add.reduceat(decays[order].ravel(), starts)
            norms = np.sqrt(np.bincount(word_indices, weights * weights))
            yield rows, word_indices, keys.ravel()[starts], weights / norms[
                word_indices
            ]


@lru_cache
def _subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index triple and weight of each subsequence for a string of the given length."""
    positions = np.array(
        [p for p in combinations(range(length), 3) if p[2] - p[0] - 2 <= MAX_GAPS]
    ).T
    return positions, DECAY ** (positions[2] - positions[0] - 2)
