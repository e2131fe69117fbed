"""Continuous ingestion of raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nudgeworks import schemas
from nudgeworks.jobs.ingest import validate_export_files, find_bad_lines
from nudgeworks.operators.events import with_parsed_time
from nudgeworks.operators.exports import get_valid_records
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.sources.incremental import AppendOnlyTable
from nudgeworks.sources.raw_folder import (
    list_hidden_exports,
    read_hidden_lines,
    read_visible_lines,
)
from nudgeworks.streaming.base import StreamJob, create_file_stream_reader

_RECORD_SCHEMA = schemas.build_schema(
    schemas.EXPORT_LINES["file_path"], *schemas.EVENTS
)


class ExportIngest(StreamJob):
    """Appends each new export's valid records to an event table once and quarantines bad lines.

    Spark's file source skips names that start with '_' or '.', so the job ingests those exports
    separately, on startup and with every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.table = AppendOnlyTable(spark, f"{folder}/events")
        self._raw_dir: str | None = None

    def watch(
        self, raw_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Stream the lines of the exports in `raw_dir`. Files must be complete when they arrive."""
        self._raw_dir = raw_dir
        return [
            read_visible_lines(
                self.spark,
                raw_dir,
                create_file_stream_reader(self.spark, files_per_batch),
            )
        ]

    def start(self, *streams: DataFrame, **options) -> StreamingQuery:
        self._add_hidden_exports()
        return super().start(*streams, **options)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._add_hidden_exports()
        # A batch contains whole files, so every line is in the same batch as its header.
        validated_lines = validate_export_files(rows)
        self.quarantine.commit(find_bad_lines(validated_lines), batch_id)
        self.table.commit(_events(validated_lines), batch_id)

    def result(self) -> DataFrame:
        if not self.table.exists():
            return with_parsed_time(
                create_small_dataframe(self.spark, [], _RECORD_SCHEMA)
            )
        return self.table.rows()

    def _add_hidden_exports(self) -> None:
        hidden_files = (
            list_hidden_exports(self.spark, self._raw_dir) if self._raw_dir else []
        )
        for table, transform in (
            (self.quarantine, find_bad_lines),
            (self.table, _events),
        ):
            ingested_names = table.note.get("hidden_exports", [])
            if new_files := [
                file for file in hidden_files if file.name not in ingested_names
            ]:
                rows = transform(
                    validate_export_files(read_hidden_lines(self.spark, new_files))
                )
                table.amend(
                    rows,
                    {
                        "hidden_exports": ingested_names
                        + [file.name for file in new_files]
                    },
                )


def _events(validated_lines: DataFrame) -> DataFrame:
    return with_parsed_time(get_valid_records(validated_lines))
