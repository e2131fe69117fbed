"""Read and write plain Parquet tables, using explicit schemas for reads."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from nudgeworks import schemas
from nudgeworks.errors import JobError, MissingInputError
from nudgeworks.functions.times import parse_time
from nudgeworks.session import run_concurrently
from nudgeworks.storage import StoragePath

_MISSING_EVENT_TYPE_SENTINEL = "(this file has no event_type column)"
# Known non-Parquet extensions. Files with any other extension, or none, are read as Parquet.
_NON_PARQUET_PATTERN = r"(?i)\.(csv|tsv|json|txt|md|log|tmp|draft)(\.gz)?$"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Layout(NamedTuple):
    """Storage layout of the events under one root path."""

    is_folder: bool
    time_type: DataType
    # Event columns stored as partition directories, such as `event_type=view`.
    in_paths: tuple[str, ...]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of `schemas.TABLES` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of `schemas.TABLES` from `data_dir`."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_table(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files or folders as one table. Raise `MissingInputError` if no files exist."""
    paths = _as_list(paths)
    missing_error = _missing_input_error(paths)
    try:
        df = spark.read.schema(schema).options(**options).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise missing_error from error
    # Count in the JVM, because a large table has too many file names to transfer to Python.
    if not len(df._jdf.inputFiles()):
        raise missing_error
    return df


def read_events(
    spark: SparkSession, paths: str | Sequence[str], leaving_out: str | None = None
) -> DataFrame:
    """Read the nine event columns from all Parquet files at or under `paths`.

    Features, segments and scores stored alongside the events are ignored: files without an
    `event_type` column yield no rows, and `leaving_out` is excluded from the listing. Within a
    folder, text-format files and Hadoop's marker files and temporary directories are skipped. Any
    other file is either read or fails the job. Under each path, `event_time` must be all strings
    or all timestamps; if the type differs between paths, strings are parsed to timestamps.
    """
    roots = _resolve_root_paths(spark, paths, leaving_out)
    roots_by_layout = defaultdict(list)
    for root, layout in zip(
        roots, run_concurrently(spark, partial(_detect_layout, spark), roots)
    ):
        if layout:
            roots_by_layout[layout].append(root.as_pattern())
    if not roots_by_layout:
        raise _missing_input_error(_as_list(paths))
    has_mixed_types = len({layout.time_type for layout in roots_by_layout}) > 1
    return reduce(
        DataFrame.union,
        (_scan(spark, *group, has_mixed_types) for group in roots_by_layout.items()),
    )


def fingerprint(
    spark: SparkSession, paths: str | Sequence[str], leaving_out: str | None = None
) -> int | None:
    """Return a hash of the file listing that changes when a file is added, removed or rewritten."""
    files = _list_files(spark, _resolve_root_paths(spark, paths, leaving_out))
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def read_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema. Raise `MissingInputError` if no files exist."""
    read_table(spark, path, StructType())
    return spark.read.parquet(str(path))


def percent_decoded(text: Column) -> Column:
    """Decode a percent-encoded URI or partition directory name, preserving plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the written table."""
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [
        str(path) for path in (paths if isinstance(paths, (list, tuple)) else [paths])
    ]


def _missing_input_error(paths: list[str]) -> MissingInputError:
    return MissingInputError(
        f"No Parquet input found at {', '.join(paths) or 'the given path'}"
    )


def _resolve_root_paths(
    spark: SparkSession, paths: str | Sequence[str], excluded: str | None
) -> list[StoragePath]:
    """Resolve the paths to list, adding outputs like `_x.parquet` that Spark would treat as hidden."""
    roots = []
    for path in _as_list(paths):
        if not (matches := StoragePath(spark, path).expanded()):
            raise _missing_input_error([path])
        for root in matches:
            roots += (
                _list_paths_excluding(root, StoragePath(spark, excluded))
                if excluded
                else [root]
            )
            roots += [root / name for name in root.matches("_*.parquet")]
            dot_paths = (root / name for name in root.matches(".*parquet"))
            roots += [folder for folder in dot_paths if folder.is_folder()]
    for root in roots:
        if root.is_hidden() and not root.is_folder():
            raise JobError(
                f"Spark cannot read the file {root} because of how its name starts"
            )
    return roots


def _list_files(spark: SparkSession, roots: Sequence[StoragePath]) -> DataFrame:
    patterns = [root.as_pattern() for root in roots]
    return spark.read.format("binaryFile").load(patterns, recursiveFileLookup=True)


def _detect_layout(spark: SparkSession, root: StoragePath) -> _Layout | None:
    """Detect the storage layout under `root`, or return None if it has no data files.

    The `event_time` type is inferred from a single sample event file.
    """
    sample_files, partition_cols = [root], ()
    if is_folder := root.is_folder():
        path = F.col("path")
        event_cols = schemas.EVENTS.names
        files = _list_files(spark, [root]).filter(~path.rlike(_NON_PARQUET_PATTERN))
        partition_checks = (
            F.bool_or(path.contains(f"/{name}=")) for name in event_cols
        )
        first_path, last_path, *partition_flags = files.agg(
            F.min(path), F.max(path), *partition_checks
        ).first()
        if first_path is None:
            return None
        sample_files = [StoragePath(spark, file) for file in (first_path, last_path)]
        partition_cols = tuple(
            name
            for name, is_partition in zip(event_cols, partition_flags)
            if is_partition
        )
    sample_schemas = (
        spark.read.parquet(sample.as_pattern()).schema for sample in sample_files
    )
    time_types = (
        schema["event_time"].dataType
        for schema in sample_schemas
        if "event_time" in schema.names
    )
    return _Layout(is_folder, next(time_types, schemas.STRING), partition_cols)


def _scan(
    spark: SparkSession, layout: _Layout, roots: list[str], parse_timestamps: bool
) -> DataFrame:
    fields = {field.name: field for field in schemas.EVENTS}
    fields["event_time"] = StructField("event_time", layout.time_type)
    # Spark applies this default only when a file lacks the column; stored nulls stay null.
    default_metadata = {"EXISTS_DEFAULT": f"'{_MISSING_EVENT_TYPE_SENTINEL}'"}
    fields["event_type"] = StructField(
        "event_type", schemas.STRING, metadata=default_metadata
    )
    reader = spark.read.schema(StructType(list(fields.values())))
    df = reader.parquet(*roots, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    if layout.is_folder:
        df = df.filter(path.endswith(".parquet") | ~path.rlike(_NON_PARQUET_PATTERN))
    for name in layout.in_paths:
        value = percent_decoded(
            F.regexp_extract(percent_decoded(path), f".*/{name}=([^/]*)/", 1)
        )
        typed_value = F.nullif(value, F.lit(_NULL_PARTITION)).cast(
            fields[name].dataType
        )
        df = df.withColumn(
            name, F.when(value != "", typed_value).otherwise(F.col(name))
        )
    if parse_timestamps and layout.time_type == schemas.STRING:
        df = df.withColumn("event_time", parse_time(F.col("event_time")))
    return df.filter(
        ~F.col("event_type").eqNullSafe(_MISSING_EVENT_TYPE_SENTINEL)
    ).withMetadata("event_type", {})


def _list_paths_excluding(
    root: StoragePath, excluded: StoragePath
) -> list[StoragePath]:
    """Return the minimal set of paths that covers everything under `root` except `excluded`."""
    if excluded.covers(root):
        return []
    if not root.covers(excluded):
        return [root]
    visible_names = (name for name in root.names() if not name.startswith(("_", ".")))
    entries = (
        root / name
        for name in visible_names
        if not re.search(_NON_PARQUET_PATTERN, name)
    )
    return [
        path for entry in entries for path in _list_paths_excluding(entry, excluded)
    ]
