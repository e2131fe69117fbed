"""The event table, stored with parsed timestamps and partitioned by event date, then load date."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks import schemas
from nudgeworks.operators.events import get_load_dates, with_parsed_time
from nudgeworks.storage import StoragePath

_PARTITION_COLUMNS = ["event_date", "load_date"]


def overwrite_load_partitions(events: DataFrame, path: str) -> None:
    """Write complete loads, overwriting any existing data with the same `load_date`.

    Each load has its own partition under an event date, so late-arriving rows are added without
    rewriting that date's existing rows, and a reload does not affect other loads.
    """
    root = StoragePath(events.sparkSession, path)
    typed = with_parsed_time(events).select(*schemas.TYPED_EVENTS.names)
    load_dates = ",".join(map(str, get_load_dates(events)))
    file_glob = f"event_date=*/load_date={{{load_dates}}}/part-*"
    existing_files = set(root.matches(file_glob))

    # Rebalancing coalesces small partitions of late data and splits skewed dates across tasks.
    writer = typed.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        str(root), mode="overwrite"
    )

    # Clear stale partitions: a corrected load may have no rows for a date the original covered.
    stale_files = existing_files and existing_files.intersection(
        root.matches(file_glob)
    )
    for folder in {file.rpartition("/")[0] for file in stale_files}:
        typed.drop(*_PARTITION_COLUMNS).limit(0).write.parquet(
            str(root / folder), mode="overwrite"
        )


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the event table. Filters on `event_date` or `load_date` use partition pruning."""
    events = spark.read.schema(schemas.TYPED_EVENTS).parquet(str(path))
    return events.select(*schemas.TYPED_EVENTS.names)
