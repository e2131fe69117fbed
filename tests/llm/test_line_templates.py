import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from nudgeworks.llm import line_templates
from nudgeworks.llm.line_templates import drop_template_lines
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    sentence,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan


def reference_line_removals(texts):
    """Return the (doc_id, line_no) pairs to remove, using raw tokens. Assumes none need masking."""
    pages = enumerate(text.split("\n") for text in texts)
    lines = [(d, n, line.split()) for d, page in pages for n, line in enumerate(page)]
    lines = [
        (d, n, (len(tokens), *tokens[:2]), tokens) for d, n, tokens in lines if tokens
    ]
    support = Counter(
        (leaf, *field) for _, _, leaf, tokens in lines for field in enumerate(tokens)
    )
    occurrences = defaultdict(list)
    for doc_id, line_no, leaf, tokens in lines:
        positions_by_support = sorted(
            range(2, len(tokens)), key=lambda pos: support[leaf, pos, tokens[pos]]
        )
        variable_positions = positions_by_support[: len(tokens) * 3 // 10]
        template = tuple(
            "<*>" if pos in variable_positions else token
            for pos, token in enumerate(tokens)
        )
        occurrences[template].append((doc_id, line_no))
    recurring = (
        locations
        for locations in occurrences.values()
        if len({doc_id for doc_id, _ in locations}) >= 3
    )
    return {
        loc for locations in recurring for loc in locations if loc[0] != locations[0][0]
    }


def test_removes_template_lines_and_preserves_prose(spark):
    rng = random.Random(1)
    prose = [sentence(rng) for _ in range(6)]
    notice = " ".join(words(rng, 60))
    # The email addresses and names are synthetic.
    pages = [
        f"Page {n} of 12\n{text}\nThis entry was posted by {name} in {topic} today\n\n"
        f"Write to {name}@example.org\n{notice} {name} {notice}"
        for n, (text, name, topic) in enumerate(
            zip(prose, words(rng, 6), words(rng, 6))
        )
    ]
    docs = make_df(spark, enumerate(pages))
    cleaned = [(n, f"{text}\n", [0, 2, 4, 5]) for n, text in enumerate(prose)]
    assert sorted(drop_template_lines(docs, keep_first=False).collect()) == cleaned
    assert sorted(drop_template_lines(docs).collect()) == [
        (0, pages[0], []),
        *cleaned[1:],
    ]


@pytest.mark.parametrize("leaf_lines", [100_000, 45, 0])
def test_templates_match_brute_force_for_any_leaf_size(spark, as_if_large, leaf_lines):
    rng = random.Random(3)

    def make_line():
        return " ".join(rng.choices("abcde", [12, 4, 2, 1, 1], k=rng.randint(0, 11)))

    texts = ["\n".join(make_line() for _ in range(8)) for _ in range(150)]
    with mock.patch.object(line_templates, "MAX_LEAF_LINES", leaf_lines):
        actual = drop_template_lines(make_df(spark, enumerate(texts))).collect()
    expected = reference_line_removals(texts)
    assert 200 < len(expected) < 900
    assert {(row.doc_id, n) for row in actual for n in row.removed_lines} == expected
    for doc_id, text, removed in actual:
        lines = enumerate(texts[doc_id].split("\n"))
        assert text == "\n".join(line for n, line in lines if n not in removed)


@pytest.mark.parametrize("leaf_fields", [10**6, 1000, 0])
def test_long_lines_with_scattered_variables_match_brute_force(
    spark, as_if_large, leaf_fields
):
    rng = random.Random(5)
    templates = [words(rng, count) for count in (18, 19, 22, 35, 64, 150, 400)]
    slots = [
        rng.sample(range(2, len(template)), len(template) * 3 // 10 + 1)
        for template in templates
    ]

    def make_line(template, positions):
        return " ".join(
            "".join(words(rng, 3)) if pos in positions else w
            for pos, w in enumerate(template)
        )

    def make_page(select_positions):
        return "\n".join(
            make_line(template, select_positions(positions))
            for template, positions in zip(templates, slots)
        )

    pages_at_limit = [make_page(lambda positions: positions[1:]) for _ in range(6)]
    pages_below_limit = [
        make_page(lambda positions: rng.sample(positions[1:], 3)) for _ in range(6)
    ]
    texts = [
        *pages_at_limit,
        *pages_below_limit,
        make_page(lambda positions: positions),
    ]
    with mock.patch.object(line_templates, "MAX_LEAF_FIELDS", leaf_fields):
        actual = drop_template_lines(make_df(spark, enumerate(texts))).collect()
    # Each line on the last page differs by one more token than the similarity threshold allows.
    expected = {(doc_id, n) for doc_id in range(1, 12) for n in range(len(templates))}
    assert reference_line_removals(texts) == expected
    assert {(row.doc_id, n) for row in actual for n in row.removed_lines} == expected


def test_uses_shuffled_hash_join_without_sort_or_broadcast(spark):
    docs = make_df(spark, [(n, f"{n}\nAll rights reserved.") for n in range(4)])
    plan = get_executed_plan(drop_template_lines(docs))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    long_text = "\n".join(sentence(rng) for _ in range(20_000)) + " ".join(
        words(rng, 100_000)
    )
    cases = [
        (1, "All rights reserved.\nAll rights reserved.", ...),
        (2, "All  rights reserved.\r", ""),
        (3, f"{long_text}\nAll rights reserved.", long_text),
        (None, "x\nAll rights reserved.", "x"),
        (3, "Another text under the same id", ...),
        *[(4, "A repeated row is one document", ...)] * 3,
        *[(5 + n, text, ...) for n, text in enumerate([None, "", " \n\n"] * 3)],
        *[(20 + n, f"{n} {n + 1} 77", ...) for n in range(4)],
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases]), "removed_lines"
    )
    actual = drop_template_lines(docs).collect()
    expected = [(doc_id, old if new is ... else new) for doc_id, old, new in cases]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert all(
        has_clashing_columns(row) and row.removed_lines != "mine" for row in actual
    )
