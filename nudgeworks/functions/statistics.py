"""Column expressions for the chi-square test on a 2x2 contingency table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the Yates-corrected statistic for [[a, b], [c, d]], or null if any marginal is 0."""
    # Cast to double: the product of the four marginals overflows 64 bits at about 100,000 sessions.
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    total = a + b + c + d
    corrected_diff = F.greatest(F.abs(a * d - b * c) - total / 2, F.lit(0.0))
    return F.try_divide(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Return the p-value for one degree of freedom, computed as erfc(sqrt(statistic / 2)).

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    p_value = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.sqrt(F.coalesce(statistic, F.lit(0.0)) / 2),
    ).cast("double")
    return (
        F.when(statistic.isNull(), None)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )
