"""Unigram token counting using a Viterbi pass that does not materialize the tokens."""

import math
import os
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nudgeworks.errors import MissingModelError
from nudgeworks.llm.documents import with_text_features
from nudgeworks.llm.words import WordCache
from nudgeworks.storage import StoragePath

DEFAULT_MODEL = "piece_bpe_32k.model"
VITERBI, ENCODED = "n_tokens", "n_encoded"

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the minimum score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Appending these protobuf fields to a serialized model stops it from adding or removing spaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def count_tokens(
    docs: DataFrame, model_path: str | None = None, counts: Sequence[str] = (VITERBI,)
) -> DataFrame:
    """Add `n_tokens`, the number of tokens a unigram tokenizer produces for the full `text`.

    `model_path` points to a SentencePiece model on any file system and defaults to `DEFAULT_MODEL`
    in the local directory `TOKENIZER_DIR`. Its pieces and scores are read as a unigram vocabulary,
    and scores are summed in double precision. For a BPE model, the counts therefore reflect
    unigram segmentation with its vocabulary rather than BPE merges. To compare the two, include
    `ENCODED` in `counts`, which adds `n_encoded`, the count from the model's own encoder.

    Null and empty texts have zero tokens. BOS and EOS tokens are not counted, and special token
    strings are treated as plain text. Rows are counted independently, without a shuffle, so null
    ids and duplicate rows need no special handling. Other columns pass through, except those with
    the same name as a requested count, which are replaced.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingModelError("Name a SentencePiece model, or set TOKENIZER_DIR")
        model_path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
    model = StoragePath(docs.sparkSession, model_path)
    if not model.exists():
        raise MissingModelError(f"No SentencePiece model at {model}")
    output_schema = ", ".join(f"{name} long" for name in counts)
    return with_text_features(
        docs, TokenCounter(model.read_bytes(), counts), output_schema
    )


class TokenCounter:
    """Counts tokens per text. Only the model bytes are shipped; workers build the rest lazily."""

    def __init__(self, model: bytes, counts: Sequence[str] = (VITERBI,)):
        if not counts or not {VITERBI, ENCODED}.issuperset(counts):
            raise ValueError(f"The counts to choose from are {VITERBI} and {ENCODED}")
        self._model = model
        self._counts = counts

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = list(
            map(self._lattice.normalize, texts.cast(pa.binary()).to_pylist())
        )
        joined = b"".join(normalized)
        text_starts = np.cumsum([0, *map(len, normalized)])
        is_word_start = self._lattice.breaks(joined)
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(joined)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, *buffers
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()
        bounds = np.searchsorted(word_starts, text_starts)
        counts = (
            cache(words.dictionary).astype(np.int64)[word_ids] for cache in self._memos
        )
        return [
            np.diff(np.r_[0, np.cumsum(tokens_per_word)][bounds])
            for tokens_per_word in counts
        ]

    @cached_property
    def _lattice(self) -> "Lattice":
        return Lattice(SentencePieceProcessor(model_proto=self._model))

    @cached_property
    def _memos(self) -> list[WordCache]:
        encoder = SentencePieceProcessor(
            model_proto=self._model + _PRESERVE_WHITESPACE_SPEC
        )
        count_fns = {
            VITERBI: lambda words: map(self._lattice.count, words),
            ENCODED: lambda words: map(len, encoder.encode(words, num_threads=1)),
        }
        return [WordCache(count_fns[name]) for name in self._counts]


class Lattice:
    """Viterbi segmentation over vocabulary pieces matched by an Aho-Corasick automaton."""

    def __init__(self, model: SentencePieceProcessor):
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i for i in piece_ids if not any(check(i) for check in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        self._model = model
        # Prefer a one-byte space to the three-byte marker so it fits the byte-pair lookup table.
        self._space = " " if SPACE in scores and " " not in "".join(scores) else SPACE
        scores = {
            piece.replace(SPACE, self._space): score for piece, score in scores.items()
        }
        self._has_bytes = any(map(model.is_byte, piece_ids))
        self._unknown_score = float(np.float32(min(scores.values()) - UNKNOWN_PENALTY))
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._is_break = self._break_table(scores)

    def normalize(self, text: bytes) -> bytes:
        return self._model.normalize(text).replace(SPACE.encode(), self._space.encode())

    def breaks(self, text: bytes) -> np.ndarray:
        """Mark byte offsets no token can span, so the words between can be counted separately."""
        data = np.frombuffer(text, np.uint8)
        is_break = np.ones(len(text) + 1, bool)
        is_break[1:-1] = self._is_break.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_break

    def count(self, text: str) -> int:
        """Return the number of tokens on the highest-scoring path.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces the current best. As in the tokenizer, ties therefore favor the longer final piece.
        """
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = sorted(
                [*matches, *self._unknowns(text)], key=lambda match: match[0]
            )
        # Index n holds the best path ending at character n; index -1 holds the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = last_unknown != end - 1
                    last_unknown = end
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + num_tokens
        return token_counts[len(text) - 1]

    def _unknowns(self, text: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches for out-of-vocabulary characters.

        With byte fallback, each byte is one token. Otherwise the token count is 0, a sentinel
        meaning that consecutive unknown characters count as a single token.
        """
        return [
            (end, (1, self._unknown_score, len(character.encode()) * self._has_bytes))
            for end, character in enumerate(text)
            if character not in self._alphabet
        ]

    def _break_table(self, pieces: Iterable[str]) -> np.ndarray:
        """Build a lookup table marking the adjacent byte pairs that no token can contain."""
        is_break = np.full((256, 256), self._has_bytes)
        # Without byte fallback, consecutive unknown characters also form a single token.
        known_ascii = [
            ord(character) for character in self._alphabet if character.isascii()
        ]
        is_break[known_ascii, :] = is_break[:, known_ascii] = True
        is_break[:, _CONTINUATION_BYTES] = False
        for piece in pieces:
            for pair in pairwise(piece.encode()):
                is_break[pair] = False
        return is_break.ravel()
