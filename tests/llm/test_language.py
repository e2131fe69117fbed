import math
import random
from collections import Counter
from itertools import product
from unittest import mock

import pytest
import regex

from nudgeworks.llm import language
from nudgeworks.llm.language import PENALTY, fit_languages, identify_languages
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    with_conflicting_columns,
    words,
)

LANGUAGES = {
    "aa": "ka ki ko ta ti".split(),
    "bb": "ré lu ta mö".split(),
    "cc": "да ны ko".split(),
}


def extract_char_ngrams(word, n):
    return (
        [f" {word} "[pos : pos + n] for pos in range(len(word) + 3 - n)]
        if n
        else [word]
    )


def reference_tokenize(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (" ".join(words(rng, 30, syllables)), lang)
        for lang, syllables in [*LANGUAGES.items()] * 5
    ]
    return [
        *rows,
        rows[0],
        ("Ka-KI, 12ko!" + "ta" * 100, "aa"),
        (None, "dd"),
        ("zzz", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(
        with_conflicting_columns(make_df(spark, training, "text string, lang string"))
    )


def test_model_contains_log_frequencies_of_all_words_and_ngrams(model, training):
    counts = Counter(
        (lang, n, feature)
        for text, lang in training
        for word in reference_tokenize(lang and text)
        for n in range(len(word) > 40, 5)
        for feature in extract_char_ngrams(word, n)
    )
    totals = Counter(key[:2] for key in counts.elements())
    expected = {
        key: math.log10(count / totals[key[:2]]) for key, count in counts.items()
    }
    assert {row[:3]: row[3] for row in model.collect()} == pytest.approx(expected)


def test_ngram_backoff_matches_reference_scorer(spark, model):
    log_probs = {row[:3]: row[3] for row in model.collect()}
    vocabulary = {key[1:] for key in log_probs}

    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            if matches := [
                ngram
                for ngram in extract_char_ngrams(word, n)
                if (n, ngram) in vocabulary
            ]:
                return sum(
                    log_probs.get((lang, n, ngram), -PENALTY) for ngram in matches
                ) / len(matches)
        return -PENALTY

    rng = random.Random(2)
    mixed_syllables = [s for syllables in LANGUAGES.values() for s in syllables] + list(
        "kxlд"
    )
    texts = [
        " ".join(words(rng, rng.randint(1, 3), mixed_syllables)) for _ in range(200)
    ]
    for row in identify_languages(make_df(spark, enumerate(texts)), model).collect():
        tokens = reference_tokenize(row.text)
        scores = {
            lang: sum(score_word(word, lang) for word in tokens) for lang in LANGUAGES
        }
        odds = {
            lang: 10 ** (total / math.sqrt(len(tokens)))
            for lang, total in scores.items()
        }
        assert scores[row.lang_pred] == pytest.approx(max(scores.values()))
        assert row.score == pytest.approx(odds[row.lang_pred] / sum(odds.values()))


def test_max_entries_keeps_most_frequent_features(spark, training, model):
    pruned_model = fit_languages(
        make_df(spark, training, "text string, lang string"), max_entries=300
    )
    retained_rows = set(pruned_model.collect())
    all_rows = set(model.collect())
    assert 100 < len(retained_rows) <= 300 and retained_rows < all_rows
    assert all(
        dropped[3] < row[3]
        for dropped in all_rows - retained_rows
        for row in retained_rows
        if row[:2] == dropped[:2]
    )


def test_large_vocabulary_keeps_rare_words_with_many_languages(spark):
    vocabulary = list(map("".join, product("abcdefg", repeat=4)))
    rows = [(" ".join(vocabulary), "large"), ("zz " * 5000 + "face", "small")]
    rows += [("other", f"other{n}") for n in range(98)]
    model = fit_languages(make_df(spark, rows, "text string, lang string"))
    assert (
        identify_languages(make_df(spark, [(1, "face")]), model).first().lang_pred
        == "large"
    )
    assert model.filter("lang = 'large' AND n = 0").count() == len(vocabulary)


@pytest.mark.parametrize("entries", [0, 100])
def test_model_too_large_to_broadcast_gives_same_results(
    spark, model, as_if_large, entries
):
    rng = random.Random(3)
    mixed_syllables = [s for syllables in LANGUAGES.values() for s in syllables] + list(
        "kxlд"
    )
    texts = [
        " ".join(words(rng, 4, syllables) * 2)
        for syllables in [mixed_syllables, *LANGUAGES.values()] * 30
    ]
    texts += [
        *words(rng, 60, mixed_syllables),
        None,
        "",
        "12 ?!",
        "qqq",
        "qkq",
        "taré" * 500,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    docs = with_conflicting_columns(
        make_df(spark, rows), "score", "text_hash", "copies", "column_0"
    )
    expected = identify_languages(docs, model)
    with mock.patch.object(language, "MAX_BROADCAST_ENTRIES", entries):
        actual = identify_languages(docs, model)
    assert actual.dtypes == expected.dtypes
    actual, expected = (
        df.orderBy("doc_id", "text").collect() for df in (actual, expected)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = "kaki " * 1000 + "rélu " * 600_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (None, "KAKI"),
        (5, long_text),
        *[(6, "даны")] * 2,
    ]
    actual = identify_languages(
        with_conflicting_columns(make_df(spark, rows), "score"), model
    ).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "cc",
        "cc",
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0] and all(
        map(has_clashing_columns, actual)
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    training_df = make_df(
        spark, [("same words", "zz"), ("same words", "mm")], "text string, lang string"
    )
    docs = make_df(spark, [(1, "same sword")])
    model = fit_languages(training_df)
    assert identify_languages(docs, model).first()[2:] == ("mm", 0.5)
    assert identify_languages(docs, model.limit(0)).first()[2:] == ("und", 0.0)
