"""Read the landing folder of raw CSV exports as lines of text."""

import hashlib
import logging
import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType

from nudgeworks import schemas
from nudgeworks.errors import MissingInputError
from nudgeworks.operators.joins import broadcast_or_skew_join
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.session import materialize, run_concurrently
from nudgeworks.sources.tables import percent_decoded
from nudgeworks.storage import OwnedFolder, StoragePath

log = logging.getLogger(__name__)

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"
# Longer than any valid header.
_HEADER_BYTES = 1024
_HEADER_SCHEMA = schemas.build_schema(
    file_path=schemas.STRING, header=BinaryType(), size=schemas.LONG
)
_PATH_MAPPING_SCHEMA = schemas.build_schema(
    file_path=schemas.STRING, archived=schemas.STRING, weight=schemas.INT
)
# Paths that are valid as is on every file system and in every locale.
_PORTABLE_PATH_PATTERN = re.compile(r"(\w[\w=-]{0,99}/)?\.?\w[\w.=-]{0,99}", re.ASCII)


def list_exports(spark: SparkSession, raw_dir: str) -> list[str]:
    """List the names of the top-level '.csv' files."""
    return [
        n
        for n in _require_raw_dir(spark, raw_dir).names(files_only=True)
        if n.endswith(".csv")
    ]


def list_hidden_exports(spark: SparkSession, raw_dir: str) -> list[StoragePath]:
    """List the exports that Spark skips because their names start with '_' or '.'."""
    folder = _require_raw_dir(spark, raw_dir)
    files = (folder / name for name in list_exports(spark, raw_dir) if name[0] in "_.")
    return [file for file in files if file.is_hidden()]


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return (file_path, block, line_text) for every line of the top-level '.csv' files.

    `block` is the byte offset of the file split that contains the line.
    """
    lines = read_visible_lines(spark, raw_dir, spark.read)
    hidden_files = list_hidden_exports(spark, raw_dir)
    return (
        lines.union(read_hidden_lines(spark, hidden_files)) if hidden_files else lines
    )


def read_visible_lines(
    spark: SparkSession, raw_dir: str, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Read the non-hidden exports as in `read_lines`. Return a stream if given a stream reader."""
    folder = _require_raw_dir(spark, raw_dir)
    depth = re.sub(_SCHEME_AND_HOST, "", str(folder)).rstrip("/").count("/") + 1
    is_top_level = F.col("_metadata.file_path").rlike(
        rf"(?>{_SCHEME_AND_HOST})(/[^/]+){{{depth}}}\z"
    )
    text_df = reader.text(
        str(folder), lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return _select_line_columns(
        text_df.filter(is_top_level), percent_decoded(F.col("_metadata.file_name"))
    )


def read_hidden_lines(spark: SparkSession, files: Sequence[StoragePath]) -> DataFrame:
    """Read hidden files as in `read_lines`, mounting them in ViewFS under numeric names."""
    options = {
        f"fs.viewfs.mounttable.raw.link./{i}": file.as_uri()
        for i, file in enumerate(files)
    }
    reader = spark.read.options(**options, **{"fs.viewfs.impl.disable.cache": "true"})
    text_df = reader.text(
        [f"viewfs://raw/{i}" for i in range(len(files))], lineSep="\n"
    )
    file_names = F.lit([file.name for file in files])
    return _select_line_columns(
        text_df, file_names[F.col("_metadata.file_name").cast("int")]
    )


def read_lines_and_headers(
    spark: SparkSession, raw_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `read_lines` and (file_path, header, size) for each export.

    Headers are read from the first kilobyte only. A file that cannot be opened has a null header
    and no lines.
    """
    folder = _require_raw_dir(spark, raw_dir)

    def read_header(name: str) -> dict:
        file = folder / name
        try:
            header = (
                file.read_bytes(_HEADER_BYTES).partition(b"\n")[0].removesuffix(b"\r")
            )
        except (IllegalArgumentException, Py4JJavaError) as error:
            log.warning("%s cannot be opened: %s", file, error)
            return {"file_path": name}
        return {"file_path": name, "header": header, "size": file.size()}

    header_records = run_concurrently(spark, read_header, list_exports(spark, raw_dir))
    lines = read_lines(spark, raw_dir)
    if unreadable_paths := [
        record["file_path"] for record in header_records if "header" not in record
    ]:
        lines = lines.filter(~F.col("file_path").isin(unreadable_paths))
    headers = create_small_dataframe(spark, header_records, _HEADER_SCHEMA)
    return lines, headers.withColumn("header", F.col("header").cast("string"))


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a `position` column to the output of `read_lines`, consecutive within each block."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def read_headers(lines: DataFrame) -> DataFrame:
    """Return (file_path, header, size) for each file by scanning the output of `read_lines`."""
    first_block_position = F.when(F.col("block") == 0, F.col("position"))
    # Collecting the offsets (one per block) also makes Spark use hash aggregation. With only the
    # string aggregate, it would sort all lines.
    size = F.array_max(F.collect_set("block")) + F.count("*")
    return (
        with_line_position(lines)
        .groupBy("file_path")
        .agg(
            F.min_by("line_text", first_block_position).alias("header"),
            size.alias("size"),
        )
    )


def filter_and_number_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Filter the output of `with_line_position` and add each line's `line_no` in its file.

    A single pass materializes the lines that match `condition` and only counts the rest.
    """
    block_keys = ["file_path", "block"]
    matched_line = F.when(condition, F.struct(*lines.drop(*block_keys).columns)).alias(
        "line"
    )
    agg_exprs = [F.count("*").alias("lines"), F.min("position").alias("start")]
    line_groups = materialize(lines.groupBy(*block_keys, matched_line).agg(*agg_exprs))
    preceding_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("lines")
    line_offsets = (
        line_groups.groupBy(*block_keys)
        .agg(F.sum("lines").alias("lines"), F.min("start").alias("start"))
        .select(*block_keys, (preceding_count + 1 - F.col("start")).alias("shift"))
    )
    line_no = F.col("line.position") + F.col("shift")
    return (
        line_groups.filter(F.col("line").isNotNull())
        .join(line_offsets, block_keys)
        .select("file_path", line_no.alias("line_no"), "line.*")
    )


def restore_archive(lines: DataFrame, raw_dir: str) -> dict[str, str]:
    """Restore files from an archive of (file_path, line_no, line_text) rows.

    Tasks write contiguous line ranges, which the file system concatenates. If it does not support
    concatenation, as on object stores, each file is written by a single task. A non-portable path
    is replaced with a short hashed path that counts as an export if and only if the original did.
    Return a mapping from each restored path to its original path in the archive.
    """
    spark = lines.sparkSession
    folder = StoragePath(spark, raw_dir)
    staging_dir = OwnedFolder(folder, "_restoring")
    parts_dir = staging_dir / "parts"
    sort_keys = ["file_id", "line_no"]

    def restore_file(path: str) -> str:
        file_id = hashlib.md5(path.encode()).hexdigest()
        restored_path = path
        if not _PORTABLE_PATH_PATTERN.fullmatch(path):
            restored_path = (
                f"~{file_id}{'/~' * ('/' in path)}{'.csv' * path.endswith('.csv')}"
            )
        _concat_part_files(parts_dir / f"file_id={file_id}").move_to(
            folder / restored_path
        )
        return restored_path

    try:
        (
            lines.select(F.md5("file_path").alias("file_id"), "line_no", "line_text")
            .repartitionByRange(
                *sort_keys if folder.can_concatenate() else sort_keys[:1]
            )
            .sortWithinPartitions(*sort_keys)
            .drop("line_no")
            .write.partitionBy("file_id")
            .text(str(parts_dir), lineSep="\r\n")
        )
        paths = [
            path
            for (path,) in lines.filter("line_no = 1").select("file_path").collect()
        ]
        return dict(sorted(zip(run_concurrently(spark, restore_file, paths), paths)))
    finally:
        staging_dir.remove()


def with_archived_names(df: DataFrame, path_map: Mapping[str, str]) -> DataFrame:
    """Map the `file_path` of restored files back to their original paths in the archive."""
    renamed = [
        dict(file_path=p, archived=path_map[p], weight=1)
        for p in path_map
        if p != path_map[p]
    ]
    if not renamed:
        return df
    mapping_df = create_small_dataframe(df.sparkSession, renamed, _PATH_MAPPING_SCHEMA)
    joined_df = broadcast_or_skew_join(
        df, mapping_df, ["file_path"], "weight", df.columns
    )
    return joined_df.withColumn("file_path", F.coalesce("archived", "file_path")).drop(
        "archived"
    )


def _select_line_columns(text_df: DataFrame, file_name: Column) -> DataFrame:
    # Treat a carriage return as part of the line ending only before a line feed (CRLF).
    line = F.col("value")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    block = F.col("_metadata.file_block_start")
    return text_df.select(
        file_name.alias("file_path"), block.alias("block"), trimmed.alias("line_text")
    )


def _concat_part_files(folder: StoragePath) -> StoragePath:
    part_names = (name for name in folder.names() if name.startswith("part-"))
    parts = [
        folder / name
        for name in sorted(part_names, key=lambda n: (int(n.split("-")[1]), n))
    ]
    if len(parts) == 1:
        return parts[0]
    merged_file = folder / "whole"
    merged_file.concatenate(parts)
    return merged_file


def _require_raw_dir(spark: SparkSession, raw_dir: str) -> StoragePath:
    folder = StoragePath(spark, raw_dir)
    if not folder.exists():
        raise MissingInputError(f"The raw folder {raw_dir} does not exist")
    return folder
