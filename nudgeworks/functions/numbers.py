"""Safe division and strict numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which accept padding, hexadecimal, 'NaN' and suffixes such as '1d'.
INTEGER_PATTERN = r"^-?\d++\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL or `col`."""
    return f"`{name.replace('`', '``')}`"


def sql_is_finite(name: str) -> str:
    """Return a SQL predicate that rejects infinities and NaN, which Spark sorts above infinity."""
    return f"abs(double({quote_identifier(name)})) < double('infinity')"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for 0/0, signed infinity for x/0 and null for null input."""
    return (
        F.when(denominator != 0, numerator / denominator)
        .when(denominator.isNull(), None)
        .when(numerator == 0, 0.0)
        .otherwise(numerator * math.inf)
    )


def fraction_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional minus sign, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, or return null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
