"""Jobs that validate raw CSV exports and convert them to Parquet."""

import logging
import uuid
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators import exports
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.session import materialize, releasing_pins, run_concurrently
from nudgeworks.sources import raw_folder
from nudgeworks.sources.tables import percent_decoded, write_table
from nudgeworks.storage import OwnedFolder, StoragePath

log = logging.getLogger(__name__)

REPORT_SCHEMA = schemas.build_schema(
    file_path=schemas.STRING,
    ok=schemas.BOOLEAN,
    output_name=schemas.STRING,
    row_count=schemas.LONG,
    error=schemas.STRING,
)
# Subdirectories of the events directory that readers skip: outputs awaiting commit, and backups
# of replaced outputs. Backups are retained until the directory's owner deletes them.
INCOMING_DIR = "_incoming"
BACKUP_DIR = "_replaced"
_FILES_PER_BATCH = 1000


def convert_exports(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Convert each valid `x.csv` in `raw_dir` to `x.parquet` in `output_dir` and return a report.

    The report covers every file. A file with any invalid line produces no output, and its output
    from an earlier run is moved to the backup directory. Outputs of files that are not in `raw_dir`
    are kept. A single Spark job reads and parses all files once, so the cluster stays utilized
    regardless of file count or size skew.
    """
    return _convert(
        spark, raw_dir, StoragePath(spark, output_dir), withdraw_failed=True
    )


def add_exports(spark: SparkSession, raw_dir: str, events_dir: str) -> DataFrame:
    """Convert like `convert_exports`, but keep a failed file's existing output in `events_dir`."""
    return _convert(
        spark, raw_dir, StoragePath(spark, events_dir), withdraw_failed=False
    )


def summarize_outputs(spark: SparkSession, events_dir: str) -> DataFrame:
    """Read each Parquet output and return its `output_name`, `row_count` and `price_total`."""
    events_root = StoragePath(spark, events_dir)
    names = [name for name in events_root.names() if name.endswith(".parquet")]
    schema = schemas.build_schema(
        REPORT_SCHEMA["output_name"], schemas.EVENTS["price"], REPORT_SCHEMA["ok"]
    )
    df = create_small_dataframe(
        spark, ({"output_name": name} for name in names), schema
    )
    if names:
        paths = [(events_root / name).as_pattern() for name in names]
        parent_dir = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
        events = spark.read.schema(schemas.EVENTS).parquet(
            *paths, recursiveFileLookup=True
        )
        df = df.union(events.select(percent_decoded(parent_dir), "price", F.lit(True)))
    totals = F.count("ok").alias("row_count"), F.zeroifnull(F.sum("price")).alias(
        "price_total"
    )
    return materialize(df.groupBy("output_name").agg(*totals))


def scan_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the valid records, with their `file_path`, from all exports with a valid header."""
    return exports.get_valid_records(
        exports.validate_lines(*raw_folder.read_lines_and_headers(spark, raw_dir))
    )


@releasing_pins()
def quarantine_exports(
    spark: SparkSession, raw_dir: str, output_path: str
) -> DataFrame:
    """Write every line in `raw_dir` that blocks its file's conversion, with the failure reason."""
    validated = validate_export_files(raw_folder.read_lines(spark, raw_dir))
    return write_table(find_bad_lines(validated), output_path)


def inspect_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the inferred column types of each file in `raw_dir` with the declared schema."""
    lines = raw_folder.read_lines(spark, raw_dir)
    return exports.schema_drift(lines, raw_folder.read_headers(lines))


def validate_export_files(lines: DataFrame) -> DataFrame:
    """Run `exports.validate_lines` on the lines of complete files, using each file's own header."""
    return exports.validate_lines(
        raw_folder.with_line_position(lines), raw_folder.read_headers(lines)
    )


def find_bad_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines from `validate_export_files`, with their line numbers."""
    line_details = validated.drop(*schemas.EVENTS.names)
    return exports.get_invalid_lines(
        raw_folder.filter_and_number_lines(line_details, exports.is_header_or_invalid())
    )


def output_name(csv_name: Column | str) -> Column:
    """Return the name of an export's Parquet output."""
    return F.regexp_replace(csv_name, r"\.csv\z", ".parquet")


def _convert(
    spark: SparkSession, raw_dir: str, output_dir: StoragePath, withdraw_failed: bool
) -> DataFrame:
    lines, headers = raw_folder.read_lines_and_headers(spark, raw_dir)
    backup_dir = output_dir / BACKUP_DIR / uuid.uuid4().hex
    for name in (output_dir / INCOMING_DIR).names():
        _commit_output(output_dir, name, backup_dir)
    if headers.isEmpty():
        log.info("There are no CSV files in %s", raw_dir)
        return create_small_dataframe(spark, [], REPORT_SCHEMA)

    def publish(file: Row) -> None:
        if not file.ok:
            log.warning("%s was not converted: %s", file.file_path, file.error)
            if withdraw_failed:
                _move_to_backup(output_dir / file.output_name, backup_dir)
            return
        staged_path = staging_dir / f"lines/file_id={file.file_id}/reason=none"
        if not file.row_count:
            create_small_dataframe(spark, [], schemas.EVENTS).write.parquet(
                str(staged_path)
            )
        staged_path.move_to(output_dir / INCOMING_DIR / file.output_name)
        _commit_output(output_dir, file.output_name, backup_dir)

    staging_dir = OwnedFolder(output_dir, "_converting")
    try:
        report = _stage_exports(lines, headers, staging_dir / "lines")
        files = report.toLocalIterator()
        while batch := list(islice(files, _FILES_PER_BATCH)):
            run_concurrently(spark, publish, batch)
    finally:
        staging_dir.remove()
    published_name = F.when(F.col("ok"), F.col("output_name"))
    return report.withColumn("output_name", published_name).select(*REPORT_SCHEMA.names)


def _stage_exports(
    lines: DataFrame, headers: DataFrame, staging_dir: StoragePath
) -> DataFrame:
    """Stage parsed lines, partitioned by file and failure reason, and summarize them per file."""
    file_id = F.xxhash64("file_path").alias("file_id")
    parsed = exports.validate_lines(lines, headers).select(
        *schemas.EVENTS.names,
        file_id,
        F.coalesce("reason", F.lit("none")).alias("reason"),
    )
    parsed.write.parquet(str(staging_dir), partitionBy=["file_id", "reason"])
    staged = lines.sparkSession.read.schema(parsed.schema).parquet(
        staging_dir.as_pattern()
    )
    counts = staged.groupBy(
        "file_id", F.nullif("reason", F.lit("none")).alias("reason")
    ).count()
    files = headers.select("file_path", file_id)
    return materialize(
        exports.summarize_file_validation(
            files.join(counts, "file_id", "left")
        ).withColumns(
            {
                "file_id": file_id,
                "ok": F.isnull("error"),
                "output_name": output_name("file_path"),
            }
        )
    )


def _commit_output(output_dir: StoragePath, name: str, backup_dir: StoragePath) -> None:
    """Back up the existing output and move the fully written new output into place.

    If the job is interrupted between the two moves, the next run completes the commit.
    """
    _move_to_backup(output_dir / name, backup_dir)
    (output_dir / INCOMING_DIR / name).move_to(output_dir / name)


def _move_to_backup(path: StoragePath, backup_dir: StoragePath) -> None:
    if path.exists():
        path.move_to(backup_dir / path.name)
