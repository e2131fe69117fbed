"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

Winnowing selects the minimum hash in each sliding window of k-grams as a fingerprint. A passage
that spans a full window has the same fingerprint wherever it appears, so a join on fingerprints
finds every occurrence in the training documents. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.documents import (
    DOCUMENT_KEYS,
    document_key_columns,
    document_join_condition,
)
from nudgeworks.session import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SALTS = 16
# The bitmap prefilter has at most 2 ** SIEVE_BITS rows of 64 bits, regardless of benchmark size.
SIEVE_BITS = 21

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOCUMENT = [*DOCUMENT_KEYS, "doc_id", "n_words"]

# Merge the sorted positions of matched words into contiguous spans.
_HIT_SPANS = """
    zip_with(
        filter(hits, (at, n) -> NOT get(hits, n - 1) <=> at - 1),
        filter(hits, (at, n) -> NOT get(hits, n + 1) <=> at + 1),
        (first, last) -> struct(first AS start, last + 1 AS end)
    )
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    The output columns are `doc_id`, `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if
    it is shorter. A document word is a hit if it falls within an occurrence of a window.
    `hit_spans` lists consecutive hits as zero-based, end-exclusive ranges. A document is
    contaminated if it has hits and they make up at least `min_percent` percent of its words.

    Each matching fingerprint is expanded to its surrounding windows, which are then compared
    exactly, so `gram_words` affects performance but not the result. Each text is read once in
    full, and only the context around candidate matches is shuffled.

    Null and empty texts have no words, in both documents and items. Duplicate items are counted
    once, and an item with a null id produces hits but is omitted from `item_ids`. Rows with the
    same id and text are deduplicated into one output row, and a null `doc_id` is reported as null.
    An empty benchmark produces no hits. Other columns are ignored.
    """
    return _build_contamination_report(
        docs, benchmark, window_words, gram_words, min_percent
    ).drop(*DOCUMENT_KEYS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    report = _build_contamination_report(
        docs, benchmark, window_words, gram_words, min_percent
    )
    contaminated = materialize(report.filter("contaminated").select(*DOCUMENT_KEYS))
    return docs.join(contaminated, document_join_condition(contaminated), "left_anti")


def winnow(
    tokenized: DataFrame, guarantees: Sequence[int], gram_words: int
) -> DataFrame:
    """Return one row per `fingerprint` of each text's `words`, with its word offset in `at`.

    Fingerprints are computed separately for each guarantee threshold in `guarantees`, so that any
    run of that many words contains one. Ties go to the rightmost hash. A text shorter than the
    threshold gets one row with a null fingerprint. `is_first` marks a text's first row for each
    threshold.
    """
    min_hashes, min_offsets, is_new_min = {}, {}, {}
    for guarantee in guarantees:
        width = guarantee - min(guarantee, gram_words) + 1
        hashes = [F.get("grams", F.col("step") + n) for n in range(width)]
        min_hash = min_hashes[guarantee] = F.least(*hashes) if width > 1 else hashes[0]
        min_offsets[guarantee] = F.coalesce(
            *(
                F.when(hashes[n] == F.col("fingerprint"), n)
                for n in reversed(range(width))
            )
        )
        # The minimum moves when an equal or lower hash enters the window or the old minimum leaves.
        is_new_min[guarantee] = (hashes[-1] == min_hash) | (
            F.get("grams", F.col("step") - 1) < min_hash
        )
    steps_sql = "sequence(0, greatest(size(words) - guarantee, 0))"
    is_long_enough = F.size("words") >= F.col("guarantee")
    return (
        tokenized.withColumn("guarantee", F.explode(F.lit(list(guarantees))))
        .withColumn("grams", _kgram_hashes(gram_words))
        .withColumn("step", F.explode(F.expr(steps_sql)))
        .withColumn("is_first", F.col("step") == 0)
        .filter(F.col("is_first") | _select_by_guarantee(is_new_min))
        .withColumn(
            "fingerprint", F.when(is_long_enough, _select_by_guarantee(min_hashes))
        )
        .withColumn("at", F.col("step") + _select_by_guarantee(min_offsets))
        .drop("grams", "step", "guarantee")
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    min_percent: int,
) -> DataFrame:
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams need at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words, gram_words))
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    guarantees, total_bytes = windows.agg(
        F.collect_set("guarantee"), F.sum(row_bytes)
    ).first()
    use_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
    tokenized = docs.select(*document_key_columns(), "doc_id", _tokenize()).withColumn(
        "n_words", F.size("words")
    )
    fingerprints = _prefilter_fingerprints(
        winnow(tokenized, sorted(guarantees) or [window_words], gram_words), windows
    )
    context_words = F.slice("words", F.col("origin") + 1, 2 * window_words)
    candidates = fingerprints.withColumn(
        "origin", F.greatest(F.col("at") - window_words, F.lit(0))
    )
    candidates = candidates.withColumn(
        "around", F.when(F.isnotnull("fingerprint"), context_words)
    )
    candidates = candidates.select(*_DOCUMENT, "fingerprint", "at", "origin", "around")
    # Join fan-out is bounded: a fingerprint has few distinct offsets, however many items share it.
    window_offsets = windows.select("fingerprint", "before", "length").distinct()
    window_sql = "array_join(slice(around, start - origin + 1, length), ' ')"
    candidate_windows = (
        _join_benchmark(candidates, window_offsets, "fingerprint", use_broadcast)
        .withColumn("start", F.col("at") - F.col("before"))
        .withColumn(
            "window",
            F.expr(f"if(start BETWEEN 0 AND n_words - length, {window_sql}, NULL)"),
        )
        .select(*_DOCUMENT, "start", "window")
    )
    matches = _join_benchmark(
        candidate_windows,
        windows.select("window", "length", "item_id"),
        "window",
        use_broadcast,
    )
    occurrence = F.when(F.isnotnull("length"), F.struct("start", "length"))
    hits_sql = "flatten(transform(occurrences, o -> sequence(o.start, o.start + o.length - 1)))"
    return (
        matches.groupBy(*_DOCUMENT)
        .agg(
            F.collect_set(occurrence).alias("occurrences"),
            F.collect_set("item_id").alias("ids"),
        )
        .withColumn("hits", F.sort_array(F.array_distinct(F.expr(hits_sql))))
        .selectExpr(
            *_DOCUMENT[:-1],
            "bigint(n_words) AS n_words",
            "bigint(size(hits)) AS n_hit",
            f"{_HIT_SPANS} AS hit_spans",
            "sort_array(ids) AS item_ids",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _tokenize() -> Column:
    text = F.coalesce("text", F.lit(""))
    # `lower` is much faster but also changes non-ASCII letters, so use it only for ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lowercased, _SEPARATORS), "").alias("words")


def _kgram_hashes(gram_words: int) -> Column:
    """Hash every k-gram of `words`, where k is the smaller of `gram_words` and `guarantee`."""
    k = f"least(guarantee, {gram_words})"
    starts_sql = (
        f"if(size(words) < guarantee, array(), sequence(1, size(words) - {k} + 1))"
    )
    return F.expr(
        f"transform({starts_sql}, at -> xxhash64(guarantee, slice(words, at, {k})))"
    )


def _select_by_guarantee(values: dict[int, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("guarantee") == key, value) for key, value in values.items())
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's windows with their minimum-hash fingerprint and its offset (`before`).

    Short items use their length rounded down to a power of two as the guarantee threshold, so
    documents need only a few fingerprint sets, and just one if there are no short items.
    """
    guarantee_sql = (
        f"if(length = {window_words}, length, shiftleft(1, length(bin(length)) - 1))"
    )
    window_grams_sql = (
        f"slice(grams, start, length - least(guarantee, {gram_words}) + 1)"
    )
    return (
        benchmark.select("item_id", _tokenize())
        .filter("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("guarantee", F.expr(guarantee_sql))
        .withColumn("grams", _kgram_hashes(gram_words))
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .withColumn("grams", F.expr(window_grams_sql))
        .selectExpr(
            "item_id",
            "guarantee",
            "length",
            "array_join(slice(words, start, length), ' ') AS window",
            "array_min(grams) AS fingerprint",
            "int(size(grams) - array_position(reverse(grams), array_min(grams))) AS before",
        )
        .distinct()
    )


def _prefilter_fingerprints(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter against a bitmap of the benchmark fingerprints, keeping at least one row per text."""
    slot = F.col("fingerprint").bitwiseAND((1 << SIEVE_BITS) - 1)
    bit_mask = F.expr(f"shiftleft(1L, int(shiftright(fingerprint, {SIEVE_BITS}) & 63))")
    bitmap = windows.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("bits"))
    might_match = F.col("bits").bitwiseAND(bit_mask) != 0
    return (
        fingerprints.join(F.broadcast(bitmap), slot == F.col("slot"), "left")
        .filter(might_match | F.col("is_first"))
        .withColumn("fingerprint", F.when(might_match, F.col("fingerprint")))
    )


def _join_benchmark(
    df: DataFrame, lookup: DataFrame, key: str, use_broadcast: bool
) -> DataFrame:
    """Left-join a benchmark lookup table, using either a broadcast join or a salted join."""
    if use_broadcast:
        return df.join(F.broadcast(lookup), key, "left")
    doc_hash = F.xxhash64(*DOCUMENT_KEYS)
    salt = F.when(F.isnull(key), doc_hash).otherwise(F.pmod(doc_hash, F.lit(SALTS)))
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)"))
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_lookup, [key, "salt"], "left")
        .drop("salt")
    )
