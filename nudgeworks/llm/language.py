"""Word-based language identification with character n-gram back-off (Jauhiainen et al., 2016)."""

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.llm.batches import text_slices
from nudgeworks.llm.documents import with_text_features, sanitized_text
from nudgeworks.llm.words import CsrMatrix, TokenizedTexts, tokenize_texts
from nudgeworks.operators.joins import skew_left_join, broadcast_or_skew_join
from nudgeworks.session import materialize, ship_package

UNDETERMINED = "und"
# Model entries beyond this limit are joined instead of broadcast. Results are unaffected.
MAX_BROADCAST_ENTRIES = 500_000
# Longer words are represented only by their n-grams, which bounds the size of a model entry.
MAX_WORD_LETTERS = 40
# A feature missing from a language is scored as if its frequency were 10 ** -PENALTY.
PENALTY = 7.0
_WORD = 0
_STRETCH = 64
# Gains are quantized to this step so that sums, and thus ties, are independent of summation order.
_GRAIN = 2.0**-28
_TEXT_KEY = ["text_hash", "text_check"]


def fit_languages(
    docs: DataFrame, max_ngram: int = 4, max_entries: int | None = None
) -> DataFrame:
    """Fit a language identification model on all rows with a `text` and a `lang`.

    The model is a DataFrame of (lang, n, feature, log_frequency) for lower-cased words (n = 0) and
    for the n-grams of space-padded words. Counts cover all rows, including duplicates. Every
    feature is kept unless `max_entries` is set, which trades accuracy for a smaller model. Each
    (lang, n) group then keeps its most frequent features, up to an equal share of that limit;
    features tied at the cutoff are all dropped and handled by back-off.
    """
    if max_ngram < 1 or (max_entries is not None and max_entries < 1):
        raise ValueError("Needs max_ngram >= 1 and, if it is given, max_entries >= 1")
    ship_package(docs.sparkSession)
    labelled = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text()
    )
    words = labelled.mapInArrow(_count_words, "lang string, feature string, count long")
    words = materialize(
        words.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    ngrams = _explode_ngrams(words, 1, max_ngram).groupBy("lang", "n", "feature")
    ngrams = ngrams.agg(F.sum("count").alias("count"))
    word_features = words.where(F.length("feature") <= MAX_WORD_LETTERS).withColumn(
        "n", F.lit(_WORD)
    )
    counts = materialize(ngrams.unionByName(word_features))
    if max_entries is not None:
        return _prune_vocabulary(counts, max_entries)
    totals = materialize(counts.groupBy("lang", "n").agg(F.sum("count").alias("total")))
    entries = counts.join(F.broadcast(totals), ["lang", "n"])
    return entries.selectExpr(
        "lang", "n", "feature", "log10(count / total) AS log_frequency"
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), based only on the full `text`.

    A word in any language's vocabulary is scored by its log frequency in each language. An
    out-of-vocabulary word gets the mean over its known n-grams, using the largest n with a match.
    The language with the highest total is predicted, with ties broken by code-point order. The
    score is that language's posterior, treating a text of w words as sqrt(w) observations.

    Models with up to `MAX_BROADCAST_ENTRIES` entries are broadcast, avoiding a shuffle. For larger
    models only the most frequent words are broadcast, and each text's remaining word counts are
    joined to the rest of the model.

    Null texts and texts without letters get `und` with score 0, as does every text if the model is
    empty. Rows are classified independently, so null ids and duplicate rows need no special
    handling. Other columns pass through, except `lang_pred` and `score`, which are replaced.
    """
    model = model.select("lang", "n", "feature", "log_frequency")
    entry_counts = model.groupBy("lang", "n").count().collect()
    languages = sorted({row.lang for row in entry_counts})
    if sum(row["count"] for row in entry_counts) <= MAX_BROADCAST_ENTRIES:
        classifier = _LanguageClassifier(model.toArrow(), languages)
        return with_text_features(docs, classifier, "lang_pred string, score double")
    key_cols = [
        hash_fn("text").alias(name)
        for hash_fn, name in zip((F.xxhash64, F.hash), _TEXT_KEY)
    ]
    ngram_sizes = sorted({row.n for row in entry_counts} - {_WORD}, reverse=True)
    predictions = _predict_with_joins(
        docs.select(*key_cols, "text"), model, languages, ngram_sizes
    )
    # Rename the input columns by position to avoid name collisions in the join.
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    rows = docs.select("*", *key_cols).toDF(*temp_names, *_TEXT_KEY)
    rows = skew_left_join(rows, predictions, _TEXT_KEY, "copies", _TEXT_KEY)
    result_cols = {name: F.col(name) for name in ("lang_pred", "score")}
    doc_cols = [
        result_cols.pop(name.lower(), rows[i].alias(name))
        for i, name in enumerate(docs.columns)
    ]
    return rows.select(*doc_cols, *result_cols.values())


def _predict_with_joins(
    texts: DataFrame, model: DataFrame, languages: list[str], ngram_sizes: list[int]
) -> DataFrame:
    """Return `lang_pred`, `score` and `copies` for each distinct text, for a model of any size."""
    entries = F.map_from_entries(
        F.collect_list(F.struct("lang", "log_frequency"))
    ).alias("entries")
    features = materialize(
        model.groupBy("n", "feature").agg(entries, F.max("log_frequency").alias("top"))
    )
    classifier = _LanguageClassifier(_select_frequent_words(features), languages)
    schema = "words long, sums array<double>, feature array<string>, uses array<long>"
    agg_exprs = [
        F.first(name).alias(name) for name in ("words", "sums", "feature", "uses")
    ]
    texts = with_text_features(texts, classifier.sums_and_other_words, schema)
    texts = materialize(
        texts.groupBy(*_TEXT_KEY).agg(*agg_exprs, F.count("*").alias("copies"))
    )
    word_counts = texts.select(*_TEXT_KEY, F.inline(F.arrays_zip("feature", "uses")))
    words = materialize(word_counts.groupBy("feature").agg(F.count("*").alias("texts")))
    word_counts = word_counts.select(
        *_TEXT_KEY, "uses", F.xxhash64("feature").alias("word")
    )
    remaining_gains = (
        skew_left_join(
            word_counts,
            _join_word_gains(words, features, ngram_sizes),
            ["word"],
            "texts",
            _TEXT_KEY,
        )
        .repartition(*_TEXT_KEY)
        .select(*_TEXT_KEY, "uses", F.explode("gains").alias("lang", "gain"))
        .groupBy(*_TEXT_KEY, "lang")
        .agg(F.sum(F.col("uses") * F.col("gain")).alias("gain"))
        .groupBy(*_TEXT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "gain"))).alias("gains")
        )
    )
    labels = F.lit(languages)
    max_sum = F.array_max("sums")
    has_words = F.col("words") > 0
    sums = F.zip_with(
        "sums", labels, lambda total, lang: total + F.zeroifnull(F.col("gains")[lang])
    )
    odds = F.transform(
        "sums", lambda total: F.pow(10.0, (total - max_sum) / F.sqrt("words"))
    )
    predicted_lang = F.element_at(labels, F.array_position("sums", max_sum).cast("int"))
    posterior = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    return materialize(
        texts.join(remaining_gains, _TEXT_KEY, "left")
        .withColumn("sums", sums)
        .select(
            *_TEXT_KEY,
            "copies",
            F.when(has_words, predicted_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(has_words, posterior).otherwise(0.0).alias("score"),
        )
    )


def _select_frequent_words(features: DataFrame) -> pa.Table:
    """Select the most frequent words within the broadcast limit, with all their language entries."""
    words = features.where(F.col("n") == _WORD).withColumn(
        "band", F.floor(F.col("top") * 100)
    )
    bands = sorted(
        words.groupBy("band").agg(F.sum(F.size("entries"))).collect(), reverse=True
    )
    cutoff = int(
        (np.cumsum([size for _, size in bands]) <= MAX_BROADCAST_ENTRIES).sum()
    )
    if cutoff < len(bands):
        words = words.where(F.col("band") > bands[cutoff].band)
    return words.selectExpr(
        "n", "feature", "explode(entries) AS (lang, log_frequency)"
    ).toArrow()


def _join_word_gains(
    words: DataFrame, features: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Look up per-language `gains` for each distinct word, backing off to its n-grams."""
    gains = F.transform_values(
        "entries", lambda _, v: _quantize_gain(F.greatest(v + PENALTY, F.lit(0)))
    )
    weight = F.pow(10.0, F.col("top") + PENALTY)
    features = features.select(
        "n", "feature", gains.alias("gains"), weight.alias("weight")
    )
    known_words = features.where(F.col("n") == _WORD).select("feature", "gains")
    words = materialize(words.join(known_words, "feature", "left")).withColumn(
        "word", F.xxhash64("feature")
    )
    scored = [words.where("gains IS NOT NULL").drop("feature")]
    unscored = words.where("gains IS NULL").drop("gains")
    mean_gains = F.transform_values(
        "sums", lambda _, total: _quantize_gain(total / F.col("known"))
    )
    for n in ngram_sizes:
        if unscored.isEmpty():
            break
        ngram_features = features.where(F.col("n") == n).drop("n")
        matched = materialize(
            broadcast_or_skew_join(
                _explode_ngrams(unscored, n, n),
                ngram_features,
                ["feature"],
                "weight",
                ["word"],
            )
            .select(
                "word", "texts", F.posexplode("gains").alias("place", "lang", "gain")
            )
            .groupBy("word", "texts", "lang")
            .agg(
                F.sum("gain").alias("gain"),
                F.count_if(F.col("place") == 0).alias("known"),
            )
            .groupBy("word", "texts")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("lang", "gain"))).alias(
                    "sums"
                ),
                F.sum("known").alias("known"),
            )
            .select("word", "texts", mean_gains.alias("gains"))
        )
        scored.append(matched)
        unscored = materialize(unscored.join(matched, "word", "left_anti"))
    return reduce(DataFrame.unionByName, scored)


def _quantize_gain(gain: Column) -> Column:
    return F.rint(gain / _GRAIN) * _GRAIN


def _explode_ngrams(words: DataFrame, min_n: int, max_n: int) -> DataFrame:
    """Pad each word in `feature` with spaces and explode it into (`n`, `feature`) n-gram rows."""
    other_cols = words.drop("feature").columns
    # Split long words into overlapping chunks, since `substring` scans from the start of a string.
    chunk_pattern = f"(?=(.{{1,{_STRETCH + max_n - 1}}})).{{1,{_STRETCH}}}"
    chunks_expr = f"regexp_extract_all(' ' || feature || ' ', '{chunk_pattern}')"
    return (
        words.selectExpr(*other_cols, f"explode({chunks_expr}) AS stretch")
        .selectExpr("*", "length(stretch) AS length")
        .selectExpr("*", f"explode(sequence(1, least(length, {_STRETCH}))) AS at")
        .selectExpr("*", f"explode(sequence({min_n}, {max_n})) AS n")
        .where("at + n - 1 <= length")
        .selectExpr(*other_cols, "n", "substring(stretch, at, n) AS feature")
    )


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lower-case tokens, keeping only letters and the combining marks that follow them."""
    return pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^\PL+|[^\pL\pM]\PL*", " "
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        languages = docs["lang"].dictionary_encode()
        partial_counts = []
        for rows in text_slices(docs["text"]):
            words = tokenize_texts(docs["text"][rows], _normalize_tokens)
            lang_ids = languages.indices[rows].to_numpy().astype(np.int64)[words.owners]
            pairs, counts = np.unique(lang_ids << 32 | words.ids, return_counts=True)
            lang = languages.dictionary.take(pairs >> 32)
            feature = words.vocabulary.take(pairs & 0xFFFFFFFF)
            partial_counts.append(
                pa.table({"lang": lang, "feature": feature, "count": counts})
            )
        by_word = pa.concat_tables(partial_counts).group_by(
            ["lang", "feature"], use_threads=False
        )
        totals = by_word.aggregate([("count", "sum")])
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _prune_vocabulary(counts: DataFrame, max_entries: int) -> DataFrame:
    """Prune rare features using a count histogram, so no task sorts a language's vocabulary."""
    histogram = materialize(
        counts.groupBy("lang", "n", "count").agg(F.count("*").alias("features"))
    )
    max_per_group = max_entries // max(
        1, histogram.select("lang", "n").distinct().count()
    )
    window = Window.partitionBy("lang", "n")
    # This has at most `max_entries` rows, since each row represents at least one entry.
    cutoffs = (
        histogram.withColumn(
            "total", F.sum(F.col("count") * F.col("features")).over(window)
        )
        .withColumn("rank", F.sum("features").over(window.orderBy(F.desc("count"))))
        .where(F.col("rank") <= max_per_group)
        .groupBy("lang", "n", "total")
        .agg(F.min("count").alias("least"))
    )
    top_features = counts.join(F.broadcast(cutoffs), ["lang", "n"]).where(
        "count >= least"
    )
    return materialize(
        top_features.selectExpr(
            "lang", "n", "feature", "log10(count / total) AS log_frequency"
        )
    )


class _LanguageClassifier:
    """In-memory classifier. Scores are gains over the penalty, so missing features add zero."""

    def __init__(self, entries: pa.Table, languages: list[str]):
        self._entries = entries
        self._languages = languages

    def __call__(self, texts: pa.Array) -> list:
        if not self._languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
        counts, sums, _ = self._sums(
            tokenize_texts(texts, _normalize_tokens), len(texts)
        )
        odds = 10 ** ((sums - sums.max(axis=0)) / np.sqrt(np.maximum(counts, 1)))
        labels = np.array([*self._languages, UNDETERMINED], object)
        return [
            labels[np.where(counts, sums.argmax(axis=0), -1)],
            (counts > 0) / odds.sum(axis=0),
        ]

    def sums_and_other_words(self, texts: pa.Array) -> list:
        """Return each text's word count, per-language gain sums, and unscored words with counts."""
        words = tokenize_texts(texts, _normalize_tokens)
        counts, sums, unscored = self._sums(words, len(texts))
        is_unscored = np.isin(words.ids, unscored)
        pairs = (
            words.owners[is_unscored].astype(np.int64) << 32 | words.ids[is_unscored]
        )
        pairs, pair_counts = np.unique(pairs, return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        unscored_cols = words.vocabulary.take(pairs & 0xFFFFFFFF), pair_counts
        return [
            counts,
            sums.T.tolist(),
            *(pa.ListArray.from_arrays(offsets, values) for values in unscored_cols),
        ]

    def _sums(
        self, words: TokenizedTexts, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gains, unscored = self._word_gains(
            words.vocabulary.to_numpy(zero_copy_only=False)
        )
        sums = np.array(
            [
                np.bincount(words.owners, lang_gains[words.ids], num_texts)
                for lang_gains in gains.T
            ]
        )
        return np.bincount(words.owners, minlength=num_texts), sums, unscored

    @cached_property
    def _tables(self) -> list[tuple[int, pd.Index, CsrMatrix]]:
        """Lookup tables of per-language gains in back-off order: words, then longest n-grams first."""
        tables = []
        for n in sorted(
            self._entries["n"].unique().to_pylist(), key=lambda n: (n != _WORD, -n)
        ):
            entries = self._entries.filter(pc.field("n") == n).to_pandas()
            rows, features = entries["feature"].factorize()
            columns = pd.Index(self._languages).get_indexer(entries["lang"])
            gains = np.maximum(entries["log_frequency"].to_numpy() + PENALTY, 0)
            gains = np.rint(gains / _GRAIN) * _GRAIN
            tables.append(
                (n, features, CsrMatrix.of(rows, columns, gains, len(self._languages)))
            )
        return tables

    def _word_gains(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language gains and the indices of unscored words."""
        gains, unscored = np.zeros((len(words), len(self._languages))), np.arange(
            len(words)
        )
        for n, features, weights in self._tables:
            if n == _WORD:
                terms, word_indices = words, unscored
            else:
                padded = [f" {word} " for word in words[unscored]]
                terms = [
                    word[i : i + n] for word in padded for i in range(len(word) - n + 1)
                ]
                word_indices = np.repeat(
                    unscored, [max(len(word) - n + 1, 0) for word in padded]
                )
            rows = features.get_indexer(pd.Index(terms, dtype=object))
            rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
            match_counts = np.bincount(word_indices, minlength=len(words))
            totals = weights.sums(rows, np.ones(len(rows)), word_indices, len(words))
            gains += (
                np.rint(totals / np.maximum(match_counts, 1)[:, None] / _GRAIN) * _GRAIN
            )
            unscored = unscored[match_counts[unscored] == 0]
            if not len(unscored):
                break
        return gains, unscored
