"""Tests for file discovery and error reporting in the feature job's event reader."""

import pytest

from nudgeworks import schemas
from nudgeworks.errors import JobError
from nudgeworks.operators.events import with_parsed_time
from nudgeworks.sources.tables import fingerprint, read_events
from tests.support import at, make_event, sorted_rows, write_parquet

EVENT_TIME = "2024-03-01 10:00:00"


def write_events(folder, *file_names):
    """Write a single-event Parquet file for each name, using the name as the session ID."""
    return [
        write_parquet(
            folder / name, [make_event(EVENT_TIME, "view", name)], schemas.EVENTS
        )
        for name in file_names
    ]


def sessions(events_df):
    return sorted(row.user_session for row in events_df.collect())


def test_discovers_event_files_regardless_of_name_or_layout(spark, tmp_path):
    file_names = [
        "000000_0",
        "_x.parquet/part",
        "day=2.parquet/p.parquet",
        "loose.parquet",
    ]
    file_names += ["load_date=2024-03-01/p.parquet", "old/deep [1]/part-0.snappy"]
    write_events(tmp_path, *file_names)
    (tmp_path / "README.txt").write_text("not events")
    assert sessions(read_events(spark, str(tmp_path))) == sorted(file_names)
    original_fingerprint = fingerprint(spark, str(tmp_path))
    write_events(tmp_path, "000001_0")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_reads_explicit_paths_and_globs_regardless_of_extension(spark, tmp_path):
    explicit_path, *_ = write_events(tmp_path, "events.txt", "day1", "day2")
    events_df = read_events(spark, [explicit_path, f"{tmp_path}/day*"])
    assert sessions(events_df) == ["day1", "day2", "events.txt"]


def test_reads_sources_with_different_partitioning_and_event_time_types(
    spark, table, tmp_path
):
    rows = [
        make_event(EVENT_TIME, "cart", "b", category="a/b é+%"),
        make_event(EVENT_TIME, None, "c", category=None),
    ]
    parsed_df = with_parsed_time(table("shop_events", rows))
    parsed_df.write.partitionBy("event_type", "category_code").parquet(
        f"{tmp_path}/typed"
    )
    events_df = read_events(spark, [*write_events(tmp_path, "a"), f"{tmp_path}/typed"])
    assert sorted_rows(
        events_df.select("user_session", "event_time", "event_type", "category_code")
    ) == [
        ("a", at(EVENT_TIME), "view", "toys"),
        ("b", at(EVENT_TIME), "cart", "a/b é+%"),
        ("c", at(EVENT_TIME), None, None),
    ]


def test_unreadable_file_fails_job(spark, tmp_path):
    write_events(tmp_path, "a.parquet", "c.parquet")
    # Simulate a Parquet file truncated by an interrupted upload.
    (tmp_path / "broken").write_text("PAR1")
    with pytest.raises(Exception, match="broken"):
        read_events(spark, str(tmp_path)).collect()
    write_events(tmp_path, "_hidden.parquet")
    with pytest.raises(JobError, match="_hidden.parquet"):
        read_events(spark, str(tmp_path))
