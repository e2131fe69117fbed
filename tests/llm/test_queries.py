"""Tests for the built-in queries and the corpus pipeline on shared datasets and edge cases."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from nudgeworks.llm import queries, queries_sql
from nudgeworks.llm.tables import TABLES, load
from nudgeworks.session import materialize, run_concurrently
from tests.llm.support import has_clashing_columns, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, data_dir, write_parquet

ALL_QUERIES = [
    queries.line_dedup,
    queries.embedding_near_dedup,
    queries.substring_dedup,
    queries.language_id,
    queries.simhash_near_dedup,
    queries.best_fit_packing,
    queries.token_counts,
    queries.sharding,
    queries.benchmark_decontamination,
    queries.toxicity,
    corpus_pipeline.run,
]


def write_corpus(output_dir: Path, **tables) -> str:
    for name, ddl in TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(ddl),
        )
    return str(output_dir)


def read_column_by_doc_id(input_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.embedding_near_dedup, queries.benchmark_decontamination]
)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, input_dir), expected)


@pytest.mark.parametrize(
    "query, table, truth, answer, folds, fold",
    [
        (queries.language_id, "documents", "lang", "lang_pred", 3, 1),
        (queries.toxicity, "labels", "toxic", "predicted", 4, 2),
    ],
)
def test_held_out_accuracy(spark, query, table, truth, answer, folds, fold):
    input_dir = data_dir("sf0.01")
    predictions = index_by_key(query(spark, input_dir), "doc_id")
    labels = read_column_by_doc_id(input_dir, table, truth)
    assert (
        predictions.keys()
        == read_column_by_doc_id(input_dir, "documents", "text").keys()
    )
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        assert 0 <= row["score"] <= 1
    is_correct = [
        predictions[n][answer] == label
        for n, label in labels.items()
        if predictions[n]["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_empty_tables_return_empty_results(spark, tmp_path):
    input_dir = write_corpus(tmp_path)
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, input_dir).collect(), ALL_QUERIES
        )
    )


def test_null_inputs_return_one_row_per_query(spark, tmp_path):
    tables = {"documents": [{"doc_id": 1}], "embeddings": [{"vec_id": 1}]}
    input_dir = write_corpus(tmp_path, labels=[{"doc_id": 1}], benchmark=[{}], **tables)
    results = run_concurrently(
        spark, lambda query: query(spark, input_dir).collect(), ALL_QUERIES
    )
    assert [tuple(row) for [row] in results] == [
        (1, None, [], 0),
        (1, 0, 1, True),
        (1, None, [], 0),
        (1, False, "und", 0.0),
        (1, "0" * 16, 1, True),
        (1, 0, 1, 0, 0, 1, 512),
        (1, 0, 0),
        (1, 8, 0, "rows", 0, 0, None),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), False),
        (1, False, pytest.approx(0), 0),
        (1, 0, 1, 0, 0, 1, 512),
    ]


def test_sharding_records_size_and_checksum_per_document(spark):
    input_dir = data_dir("sf0.001")
    result = queries.sharding(spark, input_dir).collect()
    texts = read_column_by_doc_id(input_dir, "documents", "text")
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in result} == expected
    assert sorted(row.slot * 24 + row.shard for row in result) == list(
        range(len(texts))
    )


def test_each_cleaning_stage_filters_rows_and_preserves_schema(spark):
    input_dir = data_dir("sf0.01")
    docs = load(spark, input_dir, "documents")
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2001, ""),
        (None, "Thinble ored the hant. " * 50_000),
    ]
    docs = docs.unionByName(
        spark.createDataFrame(edge_cases, "doc_id long, text string"), True
    )
    docs = with_conflicting_columns(docs, "score", "removed_lines", "kept", "n_tokens")
    input_dtypes = docs.dtypes
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        rows_by_stage[name] = docs.collect()
        assert sorted(docs.dtypes) == sorted(input_dtypes)
        assert all(
            has_clashing_columns(row) and row.removed_lines == "mine"
            for row in rows_by_stage[name]
        )
    stage_doc_ids = [{row.doc_id for row in rows} for rows in rows_by_stage.values()]
    assert all(
        before > after for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    )
    labels = read_column_by_doc_id(input_dir, "labels", "toxic")
    assert sum(
        (doc_id in stage_doc_ids[1]) == toxic for doc_id, toxic in labels.items()
    ) <= 0.01 * len(labels)
    non_empty_rows = [row for row in rows_by_stage["line_dedup"] if row.n_chars]
    line_counts = Counter(
        line for row in non_empty_rows for line in set(re.findall(r".*\S.*", row.text))
    )
    assert max(line_counts.values()) == 2 and all(
        row.n_chars == len(row.text) for row in non_empty_rows
    )
    assert (
        max(
            Counter(
                row.text or "" for row in rows_by_stage["simhash_near_dedup"]
            ).values()
        )
        == 1
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, input_dir).collect()
    } == stage_doc_ids[-1]
