"""Validate and parse the lines of raw CSV exports.

The operators take `lines` (file_path, line_text), including header lines, and `headers` (file_path,
header, size). Validation does not depend on line order, so a large file can be read in parallel.
A leading byte-order mark is stripped from the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.csv_fields import field_text, split_fields
from nudgeworks.functions.numbers import parse_decimal, parse_integer
from nudgeworks.operators.joins import broadcast_or_skew_join
from nudgeworks.operators.shapes import with_column_evaluated_once
from nudgeworks.session import materialize

_BYTE_ORDER_MARK = "\ufeff"
_EVENT_COLUMNS = schemas.EVENTS.names
_PARSERS = {schemas.LONG: parse_integer, schemas.DOUBLE: parse_decimal}
_NUMERIC_COLUMNS = [
    column.name for column in schemas.EVENTS if column.dataType in _PARSERS
]


def is_export(path: Column) -> Column:
    """Return whether a relative path is an export: a top-level file ending in '.csv'."""
    return path.endswith(".csv") & ~path.contains("/")


def extract_headers(numbered_lines: DataFrame) -> DataFrame:
    """Return each file's header and line count (`size`). Requires a `line_no` column."""
    header = F.when(F.col("line_no") == 1, F.col("line_text")).alias("header")
    return (
        numbered_lines.groupBy("file_path", header)
        .count()
        .groupBy("file_path")
        .agg(F.max("header").alias("header"), F.sum("count").alias("size"))
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the nine typed event columns, matched by header name, and a `reason` for invalid lines.

    The reason is 'header' for all lines of a file whose header is not exactly the nine columns (in
    any order), 'empty' for empty lines, 'encoding' for invalid UTF-8, 'fields' for malformed
    quoting or a wrong field count, and otherwise the name of the first column with an invalid
    number. A valid header line fails the numeric check, so it is never accepted as an event.
    """
    names = _header_names()
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in _EVENT_COLUMNS)
    )
    is_valid_header = (F.size("names") == len(_EVENT_COLUMNS)) & (
        F.array_min(positions) >= 0
    )
    layouts = headers.withColumn("names", names).withColumn(
        "places", F.when(is_valid_header, positions)
    )
    joined = broadcast_or_skew_join(
        lines, layouts.drop("names"), ["file_path"], "size", ["line_text"]
    )

    reason = (
        F.when(F.col("places").isNull(), "header")
        .when(F.col("line_text") == "", "empty")
        .when(~F.is_valid_utf8("line_text"), "encoding")
        .when(~F.size("fields").eqNullSafe(len(_EVENT_COLUMNS)), "fields")
    )
    typed_cols = []
    for index, column in enumerate(schemas.EVENTS):
        field = F.expr(f"get(fields, places[{index}])")
        if parse := _PARSERS.get(column.dataType):
            reason = reason.when((field != "") & parse(field).isNull(), column.name)
        value = field.try_cast(column.dataType) if parse else field_text(field)
        typed_cols.append(value.alias(column.name))
    with_fields = with_column_evaluated_once(joined, "fields", _split_line_fields())
    return with_fields.select(
        *lines.columns, "header", reason.alias("reason"), *typed_cols
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the events that passed validation, with their source file path."""
    return (
        _evaluate_reason_once(validated)
        .filter(F.col("reason").isNull())
        .select("file_path", *_EVENT_COLUMNS)
    )


def is_header_or_invalid() -> Column:
    """Match headers and invalid records, the only validated lines `get_invalid_lines` needs."""
    reason = F.col("reason")
    return ~reason.isin("header", "empty") | (F.col("line_text") == F.col("header"))


def get_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid headers and records among validated lines. Requires a `line_no` column."""
    is_first_line = F.col("line_no") == 1
    has_invalid_header = F.col("reason") == "header"
    invalid = _evaluate_reason_once(validated).filter(
        is_header_or_invalid() & (is_first_line == has_invalid_header)
    )
    return invalid.select("file_path", "line_no", "reason", "line_text")


def summarize_file_validation(reason_counts: DataFrame) -> DataFrame:
    """Return (file_path, row_count, error), given the line `count` per file and `reason`.

    The error is null if the header and all records are valid.
    """

    def count_lines(reason: str | None) -> Column:
        return F.sum(
            F.when(F.col("reason").eqNullSafe(reason), F.col("count")).otherwise(0)
        )

    def format_error(reason: str) -> Column:
        # Exclude the valid header line, which always fails on the first numeric column.
        invalid_count = F.nullifzero(
            count_lines(reason) - int(reason == _NUMERIC_COLUMNS[0])
        )
        return F.concat(
            invalid_count.cast("string"), F.lit(f" record(s) with bad {reason}")
        )

    record_errors = F.concat_ws(
        ", ", *map(format_error, ["encoding", "fields", *_NUMERIC_COLUMNS])
    )
    error = (
        F.when(F.sum("count").isNull(), "the file is empty or cannot be opened")
        .when(
            count_lines("header") > 0,
            f"the header is not the columns {', '.join(_EVENT_COLUMNS)}",
        )
        .when(record_errors != "", record_errors)
    )
    row_count = F.when(error.isNull(), count_lines(None))
    return reason_counts.groupBy("file_path").agg(
        row_count.alias("row_count"), error.alias("error")
    )


def schema_drift(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare the inferred type with the declared type for each file and column."""
    headers = materialize(headers)
    layouts = headers.select(
        "file_path", "header", "size", _header_names().alias("names")
    )
    # `lines` includes the headers. A second copy with a negative sign cancels each one out of the
    # counts, while still producing a row for every column of a header-only file.
    signed_lines = lines.select("file_path", "line_text", F.lit(1).alias("sign")).union(
        headers.select("file_path", "header", F.lit(-1))
    )
    joined = broadcast_or_skew_join(
        signed_lines, layouts, ["file_path"], "size", ["line_text"]
    )
    cells = (
        with_column_evaluated_once(joined, "fields", _split_line_fields())
        .filter(F.size("fields") == F.size("names"))
        .select(
            "file_path", "names", "sign", F.posexplode("fields").alias("place", "field")
        )
        .withColumn("value", field_text(F.col("field")))
    )

    def count_non_null(value: Column) -> Column:
        return F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0))

    value, name = F.col("value"), F.col("column_name")
    inferred_type = (
        F.when(count_non_null(value) == 0, None)
        .when(count_non_null(parse_integer(value)) == count_non_null(value), "bigint")
        .when(count_non_null(parse_decimal(value)) == count_non_null(value), "double")
        .otherwise("string")
    )
    expected_type = F.coalesce(
        *(
            F.when(name == field.name, field.dataType.simpleString())
            for field in schemas.EVENTS
        )
    )
    types_match = F.coalesce("inferred_type", "expected_type") == F.col("expected_type")
    return (
        cells.groupBy(
            "file_path",
            (F.col("place") + 1).alias("column_no"),
            F.get("names", "place").alias("column_name"),
        )
        .agg(
            count_non_null(value).alias("value_count"),
            inferred_type.alias("inferred_type"),
        )
        .withColumn("expected_type", expected_type)
        .withColumn("drifted", ~types_match.eqNullSafe(True))
    )


def _evaluate_reason_once(validated: DataFrame) -> DataFrame:
    return with_column_evaluated_once(validated, "reason", F.col("reason"))


def _header_without_bom() -> Column:
    return F.ltrim("header", F.lit(_BYTE_ORDER_MARK))


def _header_names() -> Column:
    return F.transform(split_fields(_header_without_bom()), field_text)


def _split_line_fields() -> Column:
    line = F.col("line_text")
    header_fields = split_fields(_header_without_bom())
    return F.when(line == F.col("header"), header_fields).otherwise(split_fields(line))
