"""Data quality checks on feature tables before modelling."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, NumericType, StructType

from nudgeworks import schemas
from nudgeworks.errors import JobError
from nudgeworks.functions.numbers import sql_is_finite, quote_identifier
from nudgeworks.operators.shapes import aggregate_to_rows

# Non-feature columns that the jobs add to a feature table.
_METADATA_COLUMNS = (schemas.CLUSTER, "last_load_date")


def get_feature_columns(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the non-metadata columns not in `excluded`. Each must be numeric or boolean."""
    feature_fields = [
        field
        for field in df.schema
        if field.name not in (*excluded, *_METADATA_COLUMNS)
    ]
    for field in feature_fields:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            type_name = field.dataType.simpleString()
            raise JobError(
                f"{field.name} is {type_name}, neither numeric nor boolean; exclude it"
            )
    if not feature_fields:
        raise JobError("The exclusion list leaves no feature")
    return [field.name for field in feature_fields]


def require_columns(df: DataFrame, columns: Collection[str], required_by: str) -> None:
    """Raise `JobError` if any column is missing, naming `required_by` (e.g. 'The model')."""
    if missing := sorted(set(columns) - set(df.columns)):
        raise JobError(
            f"{required_by} needs {', '.join(missing)}, which these rows do not have"
        )


def is_complete(schema: StructType = schemas.SESSION_FEATURES) -> Column:
    """Return a predicate that is true when no field in `schema` is null, NaN or infinite."""
    not_null_checks = [
        f"{quote_identifier(field.name)} IS NOT NULL" for field in schema
    ]
    finite_checks = [
        sql_is_finite(f.name) for f in schema if isinstance(f.dataType, FractionalType)
    ]
    return F.expr(" AND ".join(not_null_checks + finite_checks))


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows that models cannot use: those with a null, NaN or infinity in any column."""
    return features.filter(is_complete(features.schema))


def screening_report(features: DataFrame) -> DataFrame:
    """Report each feature's invalid-value counts over all rows and range over complete rows."""

    def build_aggregates(name: str) -> dict[str, str]:
        kept_value = f"if(kept, double({name}), NULL)"
        return {
            "feature": f"'{name}'",
            "null_rows": f"count_if({name} IS NULL)",
            "non_finite_rows": f"count_if(NOT {sql_is_finite(name)})",
            "kept_rows": "count_if(kept)",
            "dropped_rows": "count_if(NOT kept)",
            "min_value": f"min({kept_value})",
            "max_value": f"max({kept_value})",
            "is_constant": f"min({kept_value}) = max({kept_value})",
        }

    global_group = features.withColumn("kept", is_complete()).groupBy()
    return aggregate_to_rows(global_group, map(build_aggregates, schemas.FEATURES))
