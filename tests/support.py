"""Helpers for building small test tables and comparing results regardless of row order."""

import datetime
import math
import os
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from nudgeworks import schemas
from nudgeworks.operators import joins
from nudgeworks.storage import StoragePath

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def patch_hot_key_thresholds():
    """Lower the skew thresholds so small joins exercise both the hot-key and regular paths."""
    return mock.patch.multiple(joins, HOT_KEYS=3, HOT_KEY_MIN_ROWS=2)


def data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(timestamp)


def make_event(
    event_time,
    event_type,
    session="s",
    user=1,
    product=1,
    category="toys",
    price=10.0,
    day=1,
) -> dict:
    """Build an event log row; `day` sets its load date within March 2024."""
    return {
        "event_time": event_time,
        "event_type": event_type,
        "product_id": product,
        "category_code": category,
        "price": price,
        "user_id": user,
        "user_session": session,
        "load_date": datetime.date(2024, 3, day),
    }


def make_session(session_id, **overrides) -> dict:
    """Build a fully populated feature row for a segmented session, with optional overrides."""
    values = [session_id, 1, 3, 20.0, 2, 50.0, 0.5, 1.0, 1.0, False, "evening", 0]
    return dict(zip(schemas.SEGMENTED_SESSIONS.names, values)) | overrides


def write_parquet(path: Path, rows, schema) -> str:
    """Write dict rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(output_dir: Path, **tables) -> str:
    """Write the given tables to a data directory; all other tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns first and float columns last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows (in any order), comparing floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at_commit(table_name: str, after: bool = False):
    """Simulate a crash just before, or just after, the table's commit manifest is published."""
    original_publish = StoragePath.publish_json

    def failing_publish(path, content):
        is_target = f"/{table_name}/_commits/" in str(path)
        if after or not is_target:
            original_publish(path, content)
        if is_target:
            raise Stopped

    with mock.patch.object(StoragePath, "publish_json", failing_publish):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    stages = []
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(
        stage
        for stage in map(store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    )


def pairwise_auc(scores, labels) -> float:
    """Compute AUC as the fraction of correctly ranked (positive, negative) pairs; ties count half."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(labels) == 1
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
