"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks.llm.decontamination import find_contamination
from nudgeworks.llm.embedding_cells import cluster_embeddings
from nudgeworks.llm.language import fit_languages, identify_languages
from nudgeworks.llm.line_templates import drop_template_lines
from nudgeworks.llm.packing import pack_documents
from nudgeworks.llm.sentence_spans import drop_repeated_spans
from nudgeworks.llm.sharding import assign_shards
from nudgeworks.llm.simhash import cluster_by_simhash
from nudgeworks.llm.tables import load
from nudgeworks.llm.token_counts import ENCODED, VITERBI, count_tokens
from nudgeworks.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

NUM_SHARDS = 24


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template and report which lines were removed."""
    cleaned = drop_template_lines(_load_texts(spark, data_dir))
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report their offsets."""
    removed_chars_sql = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    cleaned = drop_repeated_spans(_load_texts(spark, data_dir))
    return cleaned.withColumn("n_removed_chars", F.expr(removed_chars_sql))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(3) == 1
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(_load_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence and a position within it."""
    return pack_documents(_load_texts(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with both unigram segmentation and the model's own encoder."""
    return count_tokens(_load_texts(spark, data_dir), counts=[VITERBI, ENCODED]).drop(
        "text"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, reporting document size and checksum.

    Null text has the same size and checksum as an empty string.
    """
    return assign_shards(_load_texts(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "coalesce(crc32(binary(text)), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    report = find_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = _load_texts(spark, data_dir)
    held_out = _fold_index(4) == 2
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
