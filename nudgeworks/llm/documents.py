"""Shared helpers for document keys, text processing and joining results back to documents."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nudgeworks.llm.batches import text_slices
from nudgeworks.session import ship_package

DOCUMENT_KEYS = ["doc_key", "digest"]


def document_key_columns() -> list[Column]:
    """Return two compact, non-null key columns that identify and order documents.

    Rows are the same document only if both id and text match. A row with a null id gets a
    surrogate key derived from its text, which sorts after all ids below 2**62.
    """
    surrogate_key = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(1 << 62)
    return [
        F.coalesce("doc_id", surrogate_key).alias("doc_key"),
        F.hash("text").alias("digest"),
    ]


def document_join_condition(results: DataFrame) -> list[Column]:
    """Return the condition for joining documents to a DataFrame keyed by `DOCUMENT_KEYS`."""
    return [
        key_col == results[name]
        for name, key_col in zip(DOCUMENT_KEYS, document_key_columns())
    ]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which is unique on `DOCUMENT_KEYS`, replacing same-named columns."""
    df = docs.drop(*results.drop(*DOCUMENT_KEYS).columns)
    joined = df.join(results, document_join_condition(results), "left")
    return joined.drop(*(results[name] for name in DOCUMENT_KEYS))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sanitized_text() -> Column:
    """Sanitize `text` for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def with_text_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], Sequence[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed by `feature_fn` on a few MB of text at a time.

    No shuffle is needed, and only the texts are sent to Python. `feature_fn` is broadcast along
    with the model it is bound to, so anything it caches is shared by all tasks on a worker.
    """
    ship_package(docs.sparkSession)
    broadcast_fn = docs.sparkSession.sparkContext.broadcast(feature_fn)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = []
        for text_slice in text_slices(texts):
            values = [
                pa.array(v, f.type)
                for v, f in zip(broadcast_fn.value(texts[text_slice]), fields)
            ]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return with_struct_fields(
        docs, compute_features.asNondeterministic()(sanitized_text())
    )
