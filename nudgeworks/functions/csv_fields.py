"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quotes and applies one column order to all files. Exports
require per-line validation and per-file headers, so lines are read as text and split with these
expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or has no commas or quotes. The quantifiers
# are possessive, so matching takes linear time and constant stack space for any line length.
_QUOTED_FIELD_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^,"]*+'
_VALID_LINE_PATTERN = (
    rf'^(?>(?:"{_QUOTED_FIELD_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),)++\z'
)
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'
)


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null for malformed quoting."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_CONTENT_PATTERN)),
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_fields`. Return null for an empty field."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
