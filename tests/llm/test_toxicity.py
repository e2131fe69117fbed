"""Tests for the toxicity classifier. The insults and the texts containing them are synthetic."""

import json
import math
import random
from collections import Counter
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nudgeworks.llm.string_kernel import DECAY, DEGREE, MAX_GAPS, Landmarks
from nudgeworks.llm.svm import fit_svm
from nudgeworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "blockhead", "scoundrel", "dimwit", "oaf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_polynomial_kernel(a, b):
    def vectorize(word):
        weights = Counter()
        for indices in combinations(range(len(word)), 3):
            gaps = indices[-1] - indices[0] - 2
            weights["".join(word[i] for i in indices)] += DECAY**gaps * (
                gaps <= MAX_GAPS
            )
        return Counter(
            {
                trigram: w / math.hypot(*weights.values())
                for trigram, w in weights.items()
            }
        )

    a, b = vectorize(f" {a} "), vectorize(f" {b} ")
    return sum(a[trigram] * b[trigram] for trigram in a) ** DEGREE


def random_text_with_word(rng, word, num_sentences=8):
    tokens = random_text(rng, num_sentences).split()
    tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def collect_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(make_df(spark, enumerate(texts)), model).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_text_with_word(rng, INSULTS[n % 5] if n < 80 else "") for n in range(500)
    ] + [None, ""]
    labels = [(n, int(n < 80)) for n in range(502)] + [
        (0, 0),
        (None, 1),
        (90, None),
        (900, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (1, texts[1])]), "toxic"
    )
    fitted_model = fit_toxicity(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text"),
        600,
    )
    return ToxicityModel(**json.loads(json.dumps(asdict(fitted_model))))


@given(st.lists(st.text("abé𝔘", min_size=1, max_size=9), min_size=2, max_size=6))
def test_kernel_and_landmark_approximation_match_reference(words):
    landmarks = Landmarks(words[1:])
    expected = np.array(
        [[reference_polynomial_kernel(a, b) for b in words[1:]] for a in words]
    )
    assert np.allclose(landmarks.project(words, np.eye(len(words) - 1)), expected)
    features = landmarks.project(words, landmarks.whitening())
    assert np.allclose(features @ features[1:].T, expected, atol=1e-4)


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[3.0, 0], [3, 5], [9, 1], [1, 0], [1, 5], [-20, 4]])
    weights, bias = fit_svm(points, np.arange(6) < 3, cost=1e5)
    assert np.allclose([*weights, bias], [1, 0, -2], atol=1e-3)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    scores = collect_toxicity_scores(
        spark,
        model,
        [random_text_with_word(rng, word) for word in INSULTS * 10 + [""] * 200],
    )
    assert min(scores[:50]) > 0.3 > max(scores[50:])


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(3)
    obfuscated = [
        "N.I.T.W.I.T",
        "d i m w i t",
        "block-head",
        "blockxhead",
        "scounndrel",
        "nit7wit",
    ]
    obfuscated += ["blckhead", "dimqwit", "sc0undrel", "blockheads", "nit\u200bwit"]
    obfuscated += ["bada,nitwit|kula", "d/i/m/w/i/t"]
    scores = collect_toxicity_scores(
        spark, model, [random_text_with_word(rng, word) for word in obfuscated]
    )
    assert [word for word, score in zip(obfuscated, scores) if score < 0.3] == []


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(4), 30_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?! 12"),
        (None, "ba" * 100_000),
        (5, long_text),
    ]
    non_toxic_rows += [(6, "Bada")] * 2
    rows = [*non_toxic_rows, (7, long_text + " You, NITWIT!" * 100), (None, "oaf")]
    docs = with_conflicting_columns(make_df(spark, rows), "score")
    scored_rows = score_toxicity(docs, model).collect()
    assert [0 <= row.score < 0.3 for row in scored_rows] == [True] * 7 + [False] * 2
    worst_sentences = [row.worst_sentence for row in scored_rows]
    assert worst_sentences[:3] + worst_sentences[7:] == [
        *[None] * 3,
        "you nitwit",
        "oaf",
    ]
    filtered_rows = drop_toxic(docs, model).collect()
    assert [row[:2] for row in filtered_rows] == non_toxic_rows
    assert all(
        has_clashing_columns(row) and row.score == "mine" for row in filtered_rows
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_training_label(spark, label):
    model = fit_toxicity(
        make_df(spark, [(1, "some text")]), make_df(spark, [(1, label)], LABEL_SCHEMA)
    )
    assert collect_toxicity_scores(spark, model, ["anything", None]) == pytest.approx(
        [label] * 2, abs=1e-9
    )
