"""Schemas and loader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its Parquet schema, whose types may be wider than those in `TABLES`."""
    return spark.read.parquet(table_path(data_dir, name))
