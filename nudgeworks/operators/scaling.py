"""Column statistics and z-score standardization."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nudgeworks.errors import JobError
from nudgeworks.functions.numbers import sql_double, quote_identifier

MAX_GROUPS = 256


@dataclass(frozen=True)
class Moments:
    """Count, mean, population variance, minimum and maximum of one column."""

    rows: int = 0
    mean: float = 0.0
    variance: float = 0.0
    low: float = 0.0
    high: float = 0.0

    @classmethod
    def of(
        cls, count: int, mean: float, variance: float, low: float, high: float
    ) -> Moments:
        if not count:
            return cls()
        # Summing a constant column leaves rounding error, which standardization would amplify.
        if low == high:
            return cls(count, low, 0.0, low, high)
        return cls(count, mean, variance, low, high)

    @classmethod
    def pooled(cls, groups: Sequence[Moments]) -> Moments:
        """Combine per-group moments into overall moments."""
        count = sum(group.rows for group in groups)
        if not count:
            return cls()
        mean = math.fsum(group.rows * group.mean for group in groups) / count
        sum_squares = math.fsum(
            group.rows * (group.variance + (group.mean - mean) ** 2) for group in groups
        )
        low = min(group.low for group in groups)
        high = max(group.high for group in groups)
        return cls.of(count, mean, sum_squares / count, low, high)

    @property
    def deviation(self) -> float:
        return math.sqrt(self.variance)

    def z_score(self, value: float) -> float:
        """Return the z-score of `value`, or 0 if the column is constant."""
        return (value - self.mean) / self.deviation if self.variance else 0.0

    def z_column(self, name: str) -> Column:
        """Return an expression for the z-score of the named column."""
        if not self.variance:
            return F.lit(0.0)
        centered_sql = f"double({quote_identifier(name)}) - {sql_double(self.mean)}"
        return F.expr(f"({centered_sql}) / {sql_double(self.deviation)}")


# Maps column names to their moments, in column order.
Scaling = dict[str, Moments]


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute the moments of the given columns in a single pass."""
    return _read_scaling(
        df.agg(*map(_moment_aggregates, columns)).collect()[0], columns
    )


def fit_scaling_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[int, Scaling]:
    """Compute column moments for each of up to `MAX_GROUPS` groups, in ascending key order."""
    summary_df = df.groupBy(group_col).agg(*map(_moment_aggregates, columns))
    rows = summary_df.orderBy(group_col).limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise JobError(
            f"{group_col} has more than {MAX_GROUPS} values and cannot be a segment id"
        )
    return {row[group_col]: _read_scaling(row, columns) for row in rows}


def row_count(scaling: Scaling) -> int:
    """Return the number of rows that a scaling was fitted on."""
    return next(iter(scaling.values())).rows


def standardize(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace the columns in `scaling` with their z-scores."""
    return df.withColumns(
        {name: moments.z_column(name) for name, moments in scaling.items()}
    )


def _moment_aggregates(name: str) -> Column:
    name = quote_identifier(name)
    agg_exprs = (
        f"{func}(double({name}))" for func in ("count", "avg", "var_pop", "min", "max")
    )
    return F.expr(f"struct({', '.join(agg_exprs)}) AS {name}")


def _read_scaling(row: Row, columns: Sequence[str]) -> Scaling:
    return {name: Moments.of(*row[name]) for name in columns}
