import random
import re
from unittest import mock

import pytest

from nudgeworks.llm import decontamination
from nudgeworks.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination_report(text, items):
    tokens = reference_tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item in (
        (item_id, reference_tokenize(item)) for item_id, item in items
    ):
        size = min(len(item), 13)
        ngrams = [item[pos : pos + size] for pos in range(len(item) - size + 1) if item]
        for pos in range(len(tokens)):
            if tokens[pos : pos + size] in ngrams:
                hits.update(range(pos, pos + size))
                item_ids.add(item_id)
    return (
        len(tokens),
        hits,
        sorted(item_ids - {None}),
        0 < len(hits) and len(tokens) <= 20 * len(hits),
    )


@pytest.mark.parametrize("gram_words, broadcast_bytes", [(7, 1 << 25), (3, 0)])
def test_matches_brute_force_on_repetitive_text_and_varied_item_lengths(
    spark, as_if_large, gram_words, broadcast_bytes
):
    rng = random.Random(1)

    def make_text(count):
        return " ".join(
            rng.choices(["a", "B", "é", "É", "c1", "d_e"], [9, 3, 1, 1, 1, 1], k=count)
        )

    items = [(n, make_text(n)) for n in range(5, 30)] + [
        (1, "Solo"),
        (2, "c1 É"),
        (3, "b b b"),
    ]
    items += [
        (40, "a " * 20),
        (41, None),
        (42, "..."),
        (None, "É É"),
        items[20],
        (9, items[21][1]),
    ]
    texts = [
        f"{make_text(n % 40)}, {rng.choice(items)[1] or ''}\n{make_text(n % 7)}"
        for n in range(120)
    ]
    texts += [None, "", "solo", *(item[rng.randrange(9) :] for _, item in items[:25])]
    with mock.patch.object(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes):
        docs = make_df(spark, enumerate(texts))
        benchmark = make_df(spark, items, ITEM_SCHEMA)
        actual = find_contamination(docs, benchmark, gram_words=gram_words).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        hits = {n for span in row.hit_spans for n in range(*span)}
        expected = reference_contamination_report(texts[row.doc_id], items)
        assert (row.n_words, hits, row.item_ids, row.contaminated) == expected
        assert row.n_hit == len(hits)


def test_winnowing_selects_a_quarter_of_ngrams_with_bounded_gaps(spark):
    docs = make_df(spark, [(words(random.Random(2), 4000),)], "words array<string>")
    positions = sorted(row.at for row in winnow(docs, [13], 7).select("at").collect())
    assert 900 < len(positions) < 1100
    assert {curr - prev for prev, curr in zip(positions, positions[1:])} == set(
        range(1, 8)
    )


def test_threshold_is_inclusive_and_long_texts_are_fully_scanned_without_python_udfs(
    spark,
):
    rng = random.Random(3)
    item = words(rng, 13)
    rows = [
        (count, " ".join(words(rng, count) + item)) for count in (247, 248, 200_000)
    ]
    report = find_contamination(
        make_df(spark, rows), make_df(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(report)
    )
    assert sorted(report.collect()) == [
        (count, count + 13, 13, [(count, count + 13)], [1], count == 247)
        for count, _ in rows
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None), (3, ""), (3, "")]
    docs = with_conflicting_columns(
        make_df(spark, [*clean_rows, *[(1, "leak")] * 2, (None, "leak")])
    )
    benchmark = with_conflicting_columns(
        make_df(spark, [(1, "Leak!")], ITEM_SCHEMA), "doc_id"
    )
    actual = drop_contaminated(docs, benchmark).collect()
    assert sorted((row[:2] for row in actual), key=str) == sorted(clean_rows, key=str)
    assert all(map(has_clashing_columns, actual))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 8
