"""DataFrame reshaping and partitioning helpers shared by the operators."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000
# Minimum core count assumed when partitioning training data, regardless of the cluster size.
MIN_FIT_CORES = 6


def as_doubles(columns: Iterable[str]) -> list[Column]:
    """Cast the given columns to double, keeping their names; true becomes 1."""
    return [F.expr(f"double({name}) AS {name}") for name in columns]


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the given columns that are null in each row."""
    return F.concat_ws(
        ",", *(F.expr(f"if({name} IS NULL, '{name}', NULL)") for name in columns)
    )


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into one (`keep`..., feature, value) row per input row and column."""
    numeric_df = df.select(*keep, *as_doubles(columns))
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value")


def aggregate_to_rows(
    grouped: GroupedData, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate each group into one row per spec, where a spec maps column names to SQL aggregates.

    This summarizes many columns in a single pass, without unpivoting the input first.
    """
    struct_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    struct_array = F.array(*(F.expr(f"struct({fields})") for fields in struct_fields))
    return (
        grouped.agg(struct_array.alias("_rows"))
        .select("*", F.inline("_rows"))
        .drop("_rows")
    )


def repartition_for_training(
    df: DataFrame, key: str, count: int, concurrent_fits: int = 1
) -> DataFrame:
    """Repartition and sort `count` rows by their unique `key` for reproducible iterative training.

    MLlib samples per partition, so a seed alone does not make a fit reproducible. This layout
    depends only on the data, not its order, so the same rows give the same model on any cluster.

    A fit makes hundreds of passes, and in each the driver schedules a task and collects a result
    per partition. That overhead balances the work per task when the partition count grows with the
    square root of the row count. Concurrent fits share the driver, so each gets fewer partitions.
    """
    cores = max(MIN_FIT_CORES, math.sqrt(count / MIN_PARTITION_ROWS)) / math.sqrt(
        concurrent_fits
    )
    return df.repartition(
        choose_partition_count(count, math.ceil(cores)), key
    ).sortWithinPartitions(key)


def choose_partition_count(count: int, cores: int) -> int:
    """Choose one partition per core, clamped to avoid inefficiently small or oversized ones."""
    min_partitions = math.ceil(count / MAX_PARTITION_ROWS)
    max_partitions = math.ceil(count / MIN_PARTITION_ROWS)
    return max(1, min_partitions, min(cores, max_partitions))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate its expensive expression only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Spark
    does not push such a filter below a generator, so this explodes a single-element array.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame of model parameters or job metadata without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
