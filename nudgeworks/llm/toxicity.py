"""Toxicity scoring with a sentence-level support vector machine (SVM) and a string kernel.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs,
approximated with landmark words. A sentence's margin is then a sum over its words, so each
distinct word is evaluated once. A text's score depends on its highest sentence margin and on its
`burden`: the summed penalties of its high-margin sentences, normalized by the square root of its
length because long clean texts contain some false matches by chance.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.llm.batches import bounded_sample, find_run_boundaries, text_slices
from nudgeworks.llm.documents import with_text_features, sanitized_text
from nudgeworks.llm.string_kernel import Landmarks
from nudgeworks.llm.svm import fit_sigmoid, fit_svm, sigmoid
from nudgeworks.llm.words import WordCache, TokenizedTexts, tokenize_texts
from nudgeworks.session import materialize, ship_package

THRESHOLD = 0.3
# Longer words and sentences are split, which bounds the data collected during fitting.
MAX_WORD_LETTERS = 32
MAX_SENTENCE_WORDS = 32
# Each toxic text contributes sentences for its highest-odds word and a few with similar odds.
SENTENCES_PER_TOXIC_TEXT = 6
MIN_TOP_ODDS_FRACTION = 0.7
MINING_ROUNDS = 2
SVM_COST = 10.0
# Cap each word's margin so that a misspelled insult scores nearly as high as the exact spelling.
MAX_WORD_MARGIN = 3.5

# Word delimiters. Any other non-letter within a word is treated as padding and removed.
_LETTER_SEPARATOR = "[ ,;:|/]"
# Four or more single letters in a row, as in a word that was spaced out to evade a filter.
_SPACED_LETTERS_PATTERN = re.compile(
    rf"(?<!\w)[^\W\d_](?:{_LETTER_SEPARATOR}[^\W\d_]){{3,}}(?!\w)"
)
_SENTENCE_END_MARKER = "."


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with JSON-serializable fields."""

    landmarks: Sequence[str] = ()
    weights: Sequence[float] = ()
    bias: float = 0.0
    slopes: Sequence[float] = (0.0, 0.0)
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 6000,
    num_landmarks: int = 256,
) -> ToxicityModel:
    """Fit a classifier on the texts labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_fit_rows` texts are used, half from each class, sampled by a hash of the id. They
    may be single sentences or whole documents. All sentences of a clean text are labelled clean;
    in a toxic text, the sentences containing the highest-odds words (cue words) are labelled toxic.
    The SVM is trained on these, on misspelled cue words and on one sentence per clean text, then
    refitted after each round of hard negative mining. A sigmoid over margin and burden calibrates
    the scores, with the classes weighted to their true proportions.

    Null ids and labels are ignored, an id with both labels is toxic, and texts are deduplicated.
    If texts share an id, the one with the lowest hash is used. If either class has no words, the
    model scores every text with the fraction of toxic labels, or 0 if there are no labels.
    """
    if max_fit_rows < 2 or num_landmarks < 2:
        raise ValueError("A fit needs at least two rows and two landmarks")
    ship_package(docs.sparkSession)
    sample, class_counts = _sample_labelled_texts(docs, labels, max_fit_rows // 2)
    sentences = materialize(
        sample.mapInArrow(_split_sentences, "text_id long, toxic int, sentence string")
    )
    toxic, cue_words = _mine_toxic_sentences(sentences)
    sampled_sentence = F.min_by("sentence", F.xxhash64("text_id", "sentence")).alias(
        "sentence"
    )
    clean = _collect_distinct(
        sentences.filter("toxic = 0").groupBy("text_id").agg(sampled_sentence),
        "sentence",
    )
    if not toxic or not clean:
        return ToxicityModel(
            intercept=float(
                np.log((class_counts[1] + 1e-30) / (class_counts[0] + 1e-15))
            )
        )
    model = _fit_sentence_classifier(toxic, clean, cue_words, num_landmarks)
    for _ in range(MINING_ROUNDS):
        clean |= _collect_distinct(
            score_toxicity(sample.filter("toxic = 0"), model), "worst_sentence"
        )
        model = _fit_sentence_classifier(toxic, clean, cue_words, num_landmarks)
    scored_rows = (
        score_toxicity(sample, model).select("margin", "burden", "toxic").collect()
    )
    *features, targets = np.array(sorted(scored_rows)).T
    slopes, intercept = fit_sigmoid(
        _arcsinh_transform(*features),
        targets == 1,
        class_counts[1] / class_counts.total(),
    )
    return replace(model, slopes=slopes.tolist(), intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `margin`, `burden` and `worst_sentence` columns for each full `text`.

    `worst_sentence` is normalized: lowercase, letters only, with spaced-out words collapsed.
    Ties resolve to the first sentence. A text that is null or has no letters is scored as an
    empty sentence, and its `worst_sentence` is null.

    Rows are scored independently, without a shuffle, so null ids and duplicates need no special
    handling. Columns named like the four outputs are replaced; all others pass through.
    """
    output_schema = "score double, margin double, burden double, worst_sentence string"
    return with_text_features(docs, _ToxicityScorer(model), output_schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Reduce each token to lowercase letters, appending an end marker if it ends a sentence."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens), rf"{_LETTER_SEPARATOR}|\pZ", " "
    )
    letters = pc.replace_substring_regex(letters, r"[^\pL ]+", "")
    letters = pc.replace_substring_regex(
        letters, f"([^ ]{{{MAX_WORD_LETTERS}}})", r"\1 "
    )
    ends_sentence = pc.match_substring_regex(tokens, r"[.!?…。！？]\PL*$")
    return pc.binary_join_element_wise(
        letters, pc.if_else(ends_sentence, f" {_SENTENCE_END_MARKER}", ""), ""
    )


def _tokenize_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the word offsets of their sentence boundaries."""
    has_spaced_letters = pc.match_substring_regex(
        texts, rf"(\pL{_LETTER_SEPARATOR}){{3}}\pL"
    )
    collapse_spacing = partial(_SPACED_LETTERS_PATTERN.sub, lambda match: match[0][::2])
    collapsed = pa.array(
        map(collapse_spacing, texts.filter(has_spaced_letters).to_pylist()), texts.type
    )
    texts = pc.replace_substring(
        pc.replace_with_mask(texts, has_spaced_letters, collapsed),
        "\n",
        f" {_SENTENCE_END_MARKER} ",
    )
    vocabulary, word_ids, text_indices = tokenize_texts(texts, _normalize_tokens)
    is_end_marker = word_ids == vocabulary.index(_SENTENCE_END_MARKER).as_py()
    offsets = find_run_boundaries(
        (np.cumsum(is_end_marker) + text_indices)[~is_end_marker]
    )
    word_positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    offsets = np.r_[
        np.flatnonzero(word_positions % MAX_SENTENCE_WORDS == 0), offsets[-1]
    ]
    return (
        TokenizedTexts(
            vocabulary, word_ids[~is_end_marker], text_indices[~is_end_marker]
        ),
        offsets,
    )


def _written(
    tokenized: TokenizedTexts, offsets: np.ndarray, sentence_indices: np.ndarray
) -> pa.Array:
    word_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), tokenized.ids).take(
        sentence_indices
    )
    sentence_words = pa.ListArray.from_arrays(
        word_ids.offsets, tokenized.vocabulary.take(word_ids.flatten())
    )
    return pc.binary_join(sentence_words, " ")


def _arcsinh_transform(*features: np.ndarray) -> np.ndarray:
    return np.arcsinh(np.column_stack(features))


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._model = model

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        model, (tokenized, offsets) = self._model, _tokenize_sentences(texts)
        margins = np.full(len(texts), model.bias)
        worst_sentences = np.full(len(texts), None)
        word_margins = np.minimum(
            self._word_margins(tokenized.vocabulary), MAX_WORD_MARGIN
        )
        sentence_sums = np.add.reduceat(word_margins[tokenized.ids], offsets[:-1])
        text_indices = tokenized.owners[offsets[:-1]]
        worst_indices = np.lexsort((-sentence_sums, text_indices))[
            find_run_boundaries(text_indices)[:-1]
        ]
        margins[text_indices[worst_indices]] += sentence_sums[worst_indices]
        worst_sentences[text_indices[worst_indices]] = _written(
            tokenized, offsets, worst_indices
        ).to_numpy(zero_copy_only=False)
        # A sentence's penalty starts halfway between the clean margin and the decision boundary.
        penalties = np.bincount(
            text_indices, np.maximum(sentence_sums + model.bias + 0.5, 0), len(texts)
        )
        burdens = penalties / np.sqrt(
            1 + np.bincount(tokenized.owners, minlength=len(texts)) / 100
        )
        scores = sigmoid(
            _arcsinh_transform(margins, burdens) @ model.slopes + model.intercept
        )
        return [scores, margins, burdens, worst_sentences]

    @cached_property
    def _word_margins(self) -> WordCache:
        if not self._model.landmarks:
            return WordCache(lambda words: [0.0] * len(words))
        landmarks = Landmarks(self._model.landmarks)
        weights = np.array(self._model.weights)
        # Round to remove floating-point differences that depend on the batch size.
        return WordCache(
            lambda words: landmarks.project(words, weights).round(9).tolist()
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, Counter]:
    """Return up to `limit` distinct texts per class, and the class counts before sampling."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    clean, toxic = (
        bounded_sample(
            labels.filter(F.col("toxic") == label), "doc_id", class_counts[label], limit
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    lowest_hash_text = F.min_by(sanitized_text(), F.xxhash64("text")).alias("text")
    texts = texts.groupBy("doc_id", "toxic").agg(lowest_hash_text)
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
    sample = repartitioned.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(sample.withColumn("text_id", F.xxhash64("text"))), class_counts


def _split_sentences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        tokenized, offsets = _tokenize_sentences(chunk["text"])
        source_rows = chunk.select(["text_id", "toxic"]).take(
            tokenized.owners[offsets[:-1]]
        )
        yield source_rows.append_column(
            "sentence", _written(tokenized, offsets, np.arange(len(source_rows)))
        )


def _mine_toxic_sentences(sentences: DataFrame) -> tuple[set[str], list[str]]:
    """Return the sentences that best explain the toxic labels, and their cue words.

    A word's toxicity odds are the maximum over its character n-grams, so rare forms of the same
    stem share evidence. Each word is counted once per text, so the sample size bounds its rows.
    """
    occurrences = (
        sentences.withColumn("word", F.explode(F.split("sentence", " ")))
        .groupBy("text_id", "toxic", "word")
        .agg(
            F.min(F.when(F.col("toxic") == 1, F.xxhash64("sentence"))).alias(
                "sentence_id"
            )
        )
    )
    occurrences = materialize(occurrences)
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("bad"), F.count("*").alias("texts")
        )
    )
    ngrams = (
        word_counts.selectExpr("*", "explode(array(4, 6)) AS n")
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(word) + 3 - n, 1))) AS at"
        )
        .withColumn("stem", F.expr("xxhash64(n, substring(' ' || word || ' ', at, n))"))
    )
    odds = F.sum("bad") / (F.sum("texts") - F.sum("bad") + 2)
    word_odds = ngrams.filter("bad > 0").join(
        ngrams.groupBy("stem").agg(odds.alias("odds")), "stem"
    )
    word_odds = word_odds.groupBy("word").agg(F.max("odds").alias("odds"))
    text_window = Window.partitionBy("text_id").orderBy(
        F.desc("odds"), F.xxhash64("text_id", "word")
    )
    top_words = (
        occurrences.filter("toxic = 1")
        .join(materialize(word_odds), "word")
        .withColumns(
            {
                "rank": F.row_number().over(text_window),
                "top": F.first("odds").over(text_window),
            }
        )
        .filter(
            f"rank <= {SENTENCES_PER_TOXIC_TEXT} AND odds >= {MIN_TOP_ODDS_FRACTION} * top"
        )
    )
    keyed_sentences = sentences.filter("toxic = 1").withColumn(
        "sentence_id", F.xxhash64("sentence")
    )
    matches = (
        top_words.join(keyed_sentences, ["text_id", "sentence_id"])
        .select("sentence", "word")
        .distinct()
    )
    matches = sorted(matches.collect())
    cue_counts = Counter(row.word for row in matches)
    return {row.sentence for row in matches}, [
        word for word, _ in cue_counts.most_common()
    ]


def _collect_distinct(df: DataFrame, column: str) -> set[str]:
    return set(df.select(column).toArrow()[column].drop_null().to_pylist())


def _generate_misspellings(word: str) -> list[str]:
    """Return variants with one interior `*` inserted or, for long words, one letter deleted."""
    insertions = [f"{word[:i]}*{word[i:]}" for i in range(1, len(word))]
    return insertions + [
        word[:i] + word[i + 1 :] for i in range(1, len(word) - 1) if len(word) > 7
    ]


def _fit_sentence_classifier(
    toxic: set[str], clean: set[str], cue_words: list[str], num_landmarks: int
) -> ToxicityModel:
    """Fit the SVM, using the cue words and the clean words most similar to them as landmarks."""
    cue_words = cue_words[: num_landmarks * 5 // 8]
    # Embed misspellings in clean sentences so that length and context do not leak the label.
    variants = (
        variant for word in cue_words for variant in _generate_misspellings(word)
    )
    toxic = toxic | set(map(" ".join, zip(variants, cycle(sorted(clean)))))
    clean_words = sorted(
        {word for sentence in clean for word in sentence.split()} - set(cue_words)
    )
    similarity = (
        Landmarks(cue_words).project(clean_words, np.ones(len(cue_words))).round(9)
    )
    nearest_indices = np.argsort(-similarity, kind="stable")[
        : num_landmarks - len(cue_words)
    ]
    landmarks = Landmarks(cue_words + [clean_words[i] for i in nearest_indices])
    whitening = landmarks.whitening()
    sentences = pa.array([*sorted(toxic), *sorted(clean)])
    features = np.zeros((len(sentences), whitening.shape[1]), np.float32)
    for start, end in pairwise([*range(0, len(sentences), 500), len(sentences)]):
        tokens = pc.ascii_split_whitespace(sentences[start:end])
        encoded_words = tokens.flatten().dictionary_encode()
        word_vectors = landmarks.project(
            encoded_words.dictionary.to_pylist(), whitening
        ).astype(np.float32)
        word_ids, offsets = encoded_words.indices.to_numpy(), tokens.offsets.to_pylist()
        features[start:end] = [
            word_vectors[word_ids[a:b]].sum(axis=0) for a, b in pairwise(offsets)
        ]
    weights, bias = fit_svm(features, np.arange(len(sentences)) < len(toxic), SVM_COST)
    return ToxicityModel(landmarks.words, (whitening @ weights).tolist(), bias)
