import random
from collections import Counter

import pytest

from nudgeworks.llm.sentence_spans import SpanRule, drop_repeated_spans
from nudgeworks.session import overridden
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    random_text,
    sentence,
    with_conflicting_columns,
    words,
)


def reference_dedup(documents, rule):
    """Deduplicate by brute force, checking every sentence span rather than only the shortest."""
    seen, deduped_texts = set(), []
    for sentences in documents:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                word_count = len(" ".join(span).split())
                if word_count >= (
                    rule.min_words if len(span) >= rule.sentences else rule.enough_words
                ):
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        deduped_texts.append(
            " ".join(
                sent for i, sent in enumerate(sentences) if i not in duplicate_indices
            )
        )
    return deduped_texts


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 1, 10**6)])
def test_matches_brute_force_within_and_across_batches(spark, as_if_large, rule):
    rng = random.Random(1)
    sentence_pool = [
        sentence(rng, word_count) for word_count in (1, 1, 2, 3, 5, 8, 9, 12, 16, 31)
    ]
    doc_sentences = [
        rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(120)
    ]
    docs = make_df(spark, reversed(list(enumerate(map(" ".join, doc_sentences)))))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result = sorted(drop_repeated_spans(docs, rule).collect())
    assert [row.text.strip() for row in result] == reference_dedup(doc_sentences, rule)
    for row, text in zip(result, map(" ".join, doc_sentences)):
        removed_offsets = {i for span in row.removed_spans for i in range(*span)}
        assert row.text == "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )


def test_removes_duplicate_passage_from_text_without_punctuation(spark):
    rng = random.Random(3)
    passage = words(rng, 200)
    contexts = [(words(rng, 40 + n), words(rng, 40)) for n in range(30)]
    texts = [" ".join([*prefix, *passage, *suffix]) for prefix, suffix in contexts]
    first_row, *other_rows = sorted(
        drop_repeated_spans(make_df(spark, enumerate(texts))).collect()
    )
    assert first_row.text == texts[0]
    for row, (prefix, suffix) in zip(other_rows, contexts[1:]):
        [(start, end)] = row.removed_spans
        removed_text = texts[row.doc_id][start:end]
        remaining_words = row.text.split()
        assert (
            removed_text.strip() in " ".join(passage)
            and len(removed_text.split()) > 150
        )
        assert (
            remaining_words[: len(prefix)] == prefix
            and remaining_words[-len(suffix) :] == suffix
        )


def test_removes_duplicate_passage_from_text_without_spaces(spark):
    rng = random.Random(4)

    # The Chinese and Japanese sentences are synthetic, generated from random characters.
    def random_cjk_text(start_char, num_sentences, sentence_length):
        alphabet = [chr(ord(start_char) + i) for i in range(80)]
        return "".join(
            "".join(rng.choices(alphabet, k=sentence_length)) + "。"
            for _ in range(num_sentences)
        )

    cases = []
    for start_char in "一あ":
        passage = random_cjk_text(start_char, 3, 12)
        short_passage = random_cjk_text(start_char, 3, 4)
        prefix = random_cjk_text(start_char, 2, 12)
        suffix = random_cjk_text(start_char, 2, 12)
        cases += [
            (passage, passage),
            (prefix + passage + suffix, prefix + suffix),
            *[(short_passage, short_passage)] * 2,
        ]
    result = drop_repeated_spans(
        make_df(spark, enumerate(original for original, _ in cases))
    ).collect()
    assert [row.text for row in sorted(result)] == [deduped for _, deduped in cases]


def test_deduplicates_single_repeated_word_within_document(spark):
    [row] = drop_repeated_spans(make_df(spark, [(1, "la " * 100_000)])).collect()
    assert row.text == "la " * 16


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = random_text(rng, 6)
    duplicate_row_text = random_text(rng, 4)
    long_text = random_text(rng, 20_000)
    repeated_text = random_text(rng, 5)
    rewrapped = passage.replace(". ", ".\n").replace(" ", "  ")
    cases = [
        (1, passage, ...),
        (2, passage, ""),
        (3, f"Ça 😀 va. {rewrapped} Fin!", "Ça 😀 va. Fin!"),
        (3, "Another text under the same id.", ...),
        (4, f"{long_text} {passage}", f"{long_text} "),
        (None, f"{passage} No id.", "No id."),
        (5, f"{repeated_text} {repeated_text}", f"{repeated_text} "),
        *[(6, duplicate_row_text, ...)] * 3,
        *[
            (7 + i, text, ...)
            for i, text in enumerate([None, "", " \n", "Yes. No. Maybe."] * 2)
        ],
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases]), "removed_spans"
    )
    result = drop_repeated_spans(docs).collect()
    expected = [
        (doc_id, original if deduped is ... else deduped)
        for doc_id, original, deduped in cases
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)
    assert all(
        has_clashing_columns(row) and row.removed_spans != "mine" for row in result
    )
