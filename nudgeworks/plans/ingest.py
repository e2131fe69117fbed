"""Ingestion and data quality queries for raw CSV exports and the raw event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.jobs.ingest import convert_exports, output_name, scan_exports
from nudgeworks.operators import events, exports
from nudgeworks.session import create_scratch_folder, run_concurrently
from nudgeworks.sources import event_table, raw_folder
from nudgeworks.sources.tables import load, read_events, table_path, write_table
from nudgeworks.streaming.ingest import ExportIngest


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CSV export to a separate Parquet output and return a per-file report."""
    scratch_dir = create_scratch_folder(spark, "csv-to-parquet")
    paths = raw_folder.restore_archive(
        load(spark, data_dir, "export_lines"), f"{scratch_dir}/raw"
    )
    report = convert_exports(spark, f"{scratch_dir}/raw", f"{scratch_dir}/events")
    report = raw_folder.with_archived_names(report, paths)
    return report.withColumn(
        "output_name", F.when(F.col("ok"), output_name("file_path"))
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid export records into one typed table, even from files with invalid lines."""
    scratch_dir = create_scratch_folder(spark, "csv-scan")
    paths = raw_folder.restore_archive(
        load(spark, data_dir, "export_lines"), f"{scratch_dir}/raw"
    )
    return raw_folder.with_archived_names(
        scan_exports(spark, f"{scratch_dir}/raw"), paths
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines that block an export's conversion, with the failure reason."""
    lines = _load_export_lines(spark, data_dir)
    invalid_lines = exports.get_invalid_lines(
        exports.validate_lines(lines, exports.extract_headers(lines))
    )
    return write_table(
        invalid_lines, f"{create_scratch_folder(spark, 'csv-quarantine')}/quarantine"
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's column types, inferred from all values, with the declared schema."""
    lines = _load_export_lines(spark, data_dir)
    return exports.schema_drift(lines, exports.extract_headers(lines))


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exports in two batches, restarting in between, and return totals by file and date."""
    scratch_dir = create_scratch_folder(spark, "csv-ingest")
    staging_dir = scratch_dir / "outbox"
    raw_dir = scratch_dir / "raw"
    paths = raw_folder.restore_archive(
        load(spark, data_dir, "export_lines"), str(staging_dir)
    )
    raw_dir.make_folder()
    job = ExportIngest(spark, f"{scratch_dir}/job")
    for batch_paths in (list(paths)[1::2], list(paths)[::2]):
        run_concurrently(
            spark,
            lambda path: (staging_dir / path).move_to(raw_dir / path),
            batch_paths,
        )
        job.start(*job.watch(str(raw_dir))).awaitTermination()
    by_file_and_date = job.result().groupBy("file_path", "event_date")
    totals = by_file_and_date.agg(
        F.count("*").alias("event_count"),
        F.count_if(events.is_event_type("purchase")).alias("purchases"),
        F.zeroifnull(F.sum("price")).alias("price_total"),
    )
    return raw_folder.with_archived_names(totals, paths)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine event columns from all event log Parquet files, as the feature job does."""
    return read_events(spark, table_path(data_dir, "shop_events"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table to Parquet and read it back."""
    path = f"{create_scratch_folder(spark, 'parquet-sink')}/features"
    return write_table(load(spark, data_dir, "stored_features"), path)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event timestamps, setting unparseable values to null without dropping rows."""
    parsed = events.with_parsed_time(load(spark, data_dir, "shop_events"))
    return parsed.select(*schemas.DELIVERED_EVENTS.names)


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the view, cart and purchase events used to compute hesitation time."""
    return events.filter_views_and_actions(load(spark, data_dir, "shop_events"))


def typed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events in three batches, replay the last batch and return the event table."""
    path = f"{create_scratch_folder(spark, 'event-table')}/events"
    batches = events.split_into_batches(load(spark, data_dir, "shop_events"), 3)
    for batch in [*batches, batches[-1]]:
        event_table.overwrite_load_partitions(batch, path)
    return event_table.read_event_table(spark, path)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues for each load date."""
    return events.quality_report(load(spark, data_dir, "shop_events"))


def _load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "export_lines").filter(
        exports.is_export(F.col("file_path"))
    )
