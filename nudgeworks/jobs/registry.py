"""Comparison of stored model runs on the same set of sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.times import utc_now
from nudgeworks.operators import evaluation
from nudgeworks.operators.screening import require_columns
from nudgeworks.schemas import LABEL, PROBABILITY
from nudgeworks.session import materialize, releasing_pins, run_concurrently
from nudgeworks.sources.models import RunStore
from nudgeworks.sources.tables import read_as_stored

_SCORES = f"array<struct<run_id: string, {PROBABILITY}: double>>"
