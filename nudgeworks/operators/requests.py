"""Validation and type casting of raw scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeworks.functions.numbers import parse_decimal
from nudgeworks.operators.shapes import with_column_evaluated_once, null_column_names
from nudgeworks.schemas import CLUSTER, MODEL_INPUTS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_typed_inputs(requests: DataFrame) -> DataFrame:
    """Parse the eight model inputs from each JSON `body` (null if invalid) and add `accepted`.

    A valid value is a finite number, a string containing one, or a boolean. The cluster must also
    be a 32-bit integer. There are no range checks. Supports streaming DataFrames.
    """
    sentinel = F.xxhash64("body").cast("string")
    parsed_df = with_column_evaluated_once(
        requests, "_json", _parse_json_with_sentinel(sentinel)
    ).withColumn(
        "_json", F.when(F.get("_json", 1)["_seal"] == sentinel, F.get("_json", 0))
    )
    numeric_inputs = F.struct(
        *(_parse_numeric_input(name).alias(name) for name in MODEL_INPUTS)
    )
    typed_df = with_column_evaluated_once(parsed_df, "_json", numeric_inputs).select(
        *requests.columns, "_json.*"
    )
    cluster = F.when(F.col(CLUSTER) % 1 == 0, F.col(CLUSTER).try_cast("int"))
    return typed_df.withColumn(CLUSTER, cluster).withColumn(
        "accepted", bad_fields() == ""
    )


def bad_fields() -> Column:
    """Return the comma-separated names of a typed request's invalid inputs."""
    return null_column_names(MODEL_INPUTS)


def null_out_accepted_bodies(typed_df: DataFrame) -> DataFrame:
    """Set `body` to null for accepted requests, so that only rejected bodies are shuffled."""
    return typed_df.withColumn("body", F.when(~F.col("accepted"), F.col("body")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one typed row per request, with `bad_fields` and, if rejected, its `body`."""
    # Redeliveries are exact duplicates, so `distinct` is enough to remove them.
    deduplicated_df = null_out_accepted_bodies(with_typed_inputs(requests)).distinct()
    return deduplicated_df.withColumn("bad_fields", bad_fields())


def accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation and can be scored."""
    return validated_df.filter("accepted").select(
        "request_id", "received_at", *MODEL_INPUTS
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the details needed to correct them."""
    return validated_df.filter(~F.col("accepted")).select(
        "request_id", "received_at", *MODEL_INPUTS, "body", "bad_fields"
    )


def get_scorable_requests(requests: DataFrame) -> DataFrame:
    """Parse raw requests and return the accepted ones, deduplicated by `request_id`."""
    return accepted_requests(with_typed_inputs(requests)).dropDuplicates(["request_id"])


def _parse_json_with_sentinel(sentinel: Column) -> Column:
    """Parse `body` into an array of structs: the model inputs as strings, then the sentinel.

    Spark's parser ignores trailing content after the first value. To detect it, the body is parsed
    as the start of an array, and is exactly one JSON value only if the sentinel comes second.
    """
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    fields = ", ".join(f"{name}: string" for name in [*MODEL_INPUTS, "_seal"])
    return F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON)


def _parse_numeric_input(name: str) -> Column:
    # String parsing cannot distinguish the boolean true from "true". A variant can, but is slower.
    text = F.col(f"_json.{name}")
    variant = F.from_json("body", f"{name} variant")[name]
    is_boolean_text = text.isin("true", "false")
    return F.when(is_boolean_text, variant.try_cast("double")).otherwise(
        parse_decimal(text)
    )
