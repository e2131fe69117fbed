"""Passage deduplication by matching spans of consecutive sentences (Raffel et al., 2020)."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from nudgeworks.llm.batches import find_run_boundaries, text_slices
from nudgeworks.llm.documents import (
    DOCUMENT_KEYS,
    document_key_columns,
    sanitized_text,
    unique_column_name,
    join_document_results,
)
from nudgeworks.session import ship_package

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+)""")
_WORD = re.compile(r"\S+\s*")
# Kana and Han characters, which are written without spaces between words.
_CJK_CHARACTER = re.compile(
    r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_CHARACTERS_PER_WORD = 2
_SPAN_SCHEMA = (
    "doc_key long, digest int, start int, end int, hash long, check int, seen boolean"
)
_CLEANED_TEXT_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


class SpanRule(NamedTuple):
    """Length thresholds that make a span of sentences eligible for deduplication.

    A span needs at least `sentences` sentences and `min_words` words, since short spans repeat by
    chance. A span with `enough_words` words qualifies with fewer sentences, so duplicates made of
    long sentences are not missed. Sentences longer than `max_words`, as in unpunctuated
    transcripts, are split into chunks. For both word minimums, two Chinese or Japanese characters
    count as one word.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 20
    max_words: int = 32


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate passages from each row's `text` and record them in `removed_spans`.

    The shortest spans that satisfy `rule`, starting or ending at each sentence, are hashed after
    whitespace normalization and matched across the corpus. The occurrence with the smallest id
    and offset counts as the first. Every sentence covered by a later occurrence is removed, even
    within the same document. `removed_spans` holds zero-based, end-exclusive character offsets
    into the original text.

    Each batch flags its own duplicates and shuffles only the first occurrence of a span by its
    hash, so even a passage found in a third of all documents causes no more skew than a count
    aggregation would.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty. Texts
    are never truncated. Rows with the same id and text count as one document and get the same
    result; null ids sort last. Other columns pass through, except an existing `removed_spans`
    column, which is replaced.
    """
    if min(rule) < 1:
        raise ValueError("A span needs at least one sentence and one word")
    ship_package(docs.sparkSession)
    # Sort so that a retried task builds the same batches and partitions its spans identically.
    texts = docs.select(*document_key_columns(), sanitized_text()).sortWithinPartitions(
        *DOCUMENT_KEYS
    )
    spans = texts.mapInArrow(partial(_extract_spans, rule=rule), _SPAN_SCHEMA)
    # Known duplicates need no further matching, so rehash them by position to avoid skew.
    spans = spans.withColumn("hash", F.expr("if(seen, xxhash64(doc_key, start), hash)"))
    occurrence_rank = F.rank().over(
        Window.partitionBy("hash", "check").orderBy(*DOCUMENT_KEYS, "start")
    )
    duplicate_spans = (
        spans.withColumn("occurrence", occurrence_rank)
        .filter("seen OR occurrence > 1")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed_spans")
        )
    )
    cleaned_col = unique_column_name(docs, "cut")
    has_duplicates = F.isnotnull("removed_spans")
    cleaned_expr = F.arrow_udf(_remove_spans, _CLEANED_TEXT_SCHEMA)(
        F.when(has_duplicates, sanitized_text()), "removed_spans"
    )
    return (
        join_document_results(docs, duplicate_spans)
        .withColumn(cleaned_col, cleaned_expr)
        .withColumn(
            "text",
            F.when(has_duplicates, F.col(cleaned_col)["text"]).otherwise(F.col("text")),
        )
        .withColumn("removed_spans", F.col(cleaned_col)["removed_spans"])
        .drop(cleaned_col)
    )


def _extract_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield all spans, setting `seen` on those with an earlier occurrence in the same batch."""
    position_cols = [*DOCUMENT_KEYS, "start"]
    for docs in batches:
        spans = pa.concat_batches(
            [_hash_spans(docs[rows], rule) for rows in text_slices(docs["text"])]
        )
        spans = spans.sort_by(
            [(name, "ascending") for name in ("hash", *position_cols)]
        )
        bounds = find_run_boundaries(spans["hash"].to_numpy())
        first_indices = np.repeat(bounds[:-1], np.diff(bounds))
        same_span, *same_position = (
            spans[name].to_numpy() == spans[name].to_numpy()[first_indices]
            for name in ("check", *position_cols)
        )
        spans = spans.append_column(
            "seen", pa.array(same_span & ~np.all(same_position, axis=0))
        )
        yield from pa.table(spans).to_batches(max_chunksize=100_000)


def _hash_spans(docs: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    sentences, sentence_metadata = [], []
    for row, text in enumerate(docs["text"].to_pylist()):
        has_cjk = not text.isascii() and _CJK_CHARACTER.search(text)
        for start, end, words in _split_sentences(text, rule.max_words):
            sentences.append(" ".join(words).encode())
            sentence_metadata += (
                row,
                start,
                end,
                _word_count(words) if has_cjk else len(words),
            )
    doc_indices, starts, ends, words = (
        np.array(sentence_metadata, np.int32).reshape(-1, 4).T
    )
    span_starts, span_ends = _find_span_boundaries(doc_indices, words, rule)
    joined = b"\n".join([*sentences, b""])
    offsets = np.cumsum([0, *map(len, sentences)]) + np.arange(len(sentences) + 1)
    byte_ranges = zip(offsets[span_starts].tolist(), offsets[span_ends].tolist())
    hashes = np.frombuffer(
        b"".join([xxh3_128_digest(joined[a:b]) for a, b in byte_ranges]), "<i8"
    )
    columns = {
        name: docs[name].take(doc_indices[span_starts]) for name in DOCUMENT_KEYS
    } | {
        "start": starts[span_starts],
        "end": ends[span_ends - 1],
        "hash": hashes[::2],
        "check": hashes[1::2].astype(np.int32),
    }
    return pa.record_batch(columns)


def _word_count(tokens: list[str]) -> int:
    """Count one word per token, or estimate from the character count for CJK tokens."""
    cjk_counts = (len(_CJK_CHARACTER.findall(token)) for token in tokens)
    return sum(max(1, -(-count // _CHARACTERS_PER_WORD)) for count in cjk_counts)


def _split_sentences(text: str, max_words: int) -> Iterator[tuple[int, int, list[str]]]:
    """Yield (start, end, words) for each sentence, chunking those longer than `max_words`."""
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    for start, end in pairwise([0, *ends, len(text)]):
        words = text[start:end].split()
        if len(words) > max_words:
            offsets = [
                start,
                *(match.end() for match in _WORD.finditer(text, start, end)),
            ]
            for chunk_start, chunk_end in pairwise(
                _find_chunk_boundaries(words, (max_words + 1) // 2)
            ):
                yield offsets[chunk_start], offsets[chunk_end], words[
                    chunk_start:chunk_end
                ]
        elif words:
            yield start, end, words


def _find_chunk_boundaries(words: list[str], window_size: int) -> list[int]:
    """Return chunk boundaries, splitting after the minimum hash in the next `window_size` words.

    Chunking is content-defined, so copies of a passage at different offsets quickly converge on
    the same boundaries.
    """
    sort_keys = [
        (xxh32_intdigest(word.encode()), -position)
        for position, word in enumerate(words, 1)
    ]
    bounds = [0]
    while len(words) - bounds[-1] > window_size:
        bounds.append(-min(sort_keys[bounds[-1] : bounds[-1] + window_size])[1])
    return [*bounds, len(words)]


def _find_span_boundaries(
    doc_indices: np.ndarray, word_counts: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) sentence indices of each span."""
    word_offsets = np.r_[0, np.cumsum(word_counts)]
    indices = np.arange(len(word_offsets))
    limits = rule.min_words, rule.enough_words
    min_words_bound, enough_words_bound = (
        np.searchsorted(word_offsets, word_offsets + limit) for limit in limits
    )
    ends = np.minimum(
        np.maximum(indices + rule.sentences, min_words_bound), enough_words_bound
    )
    min_words_bound, enough_words_bound = (
        np.searchsorted(word_offsets, word_offsets - limit, "right") - 1
        for limit in limits
    )
    starts = np.maximum(
        np.minimum(indices - rule.sentences, min_words_bound), enough_words_bound
    )
    forward_mask = ends < len(indices)
    backward_mask = (starts >= 0) & (ends[np.maximum(starts, 0)] != indices)
    span_starts = np.r_[indices[forward_mask], starts[backward_mask]]
    span_ends = np.r_[ends[forward_mask], indices[backward_mask]]
    same_document = doc_indices[span_starts] == doc_indices[span_ends - 1]
    return span_starts[same_document], span_ends[same_document]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, plus the merged spans. Spans must be sorted."""
    merged_spans = [[] for _ in range(len(texts))]
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    for row, start, end in zip(
        pc.list_parent_indices(spans).to_numpy().tolist(), starts, ends
    ):
        if merged_spans[row] and start <= merged_spans[row][-1][1]:
            start, previous_end = merged_spans[row].pop()
            end = max(end, previous_end)
        merged_spans[row].append((start, end))
    cleaned_texts = [
        text
        and "".join(
            text[a:b] for (_, a), (b, _) in pairwise([(0, 0), *row_spans, (None, None)])
        )
        for text, row_spans in zip(texts.to_pylist(), merged_spans)
    ]
    columns = [
        pa.array(cleaned_texts, pa.string()),
        pa.array(merged_spans, _SPAN_LIST_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed_spans"])
