import csv
import datetime
import io
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.errors import MissingInputError
from nudgeworks.functions.csv_fields import field_text, split_fields
from nudgeworks.jobs.features import build_features, build_features_from_exports
from nudgeworks.jobs.ingest import (
    add_exports,
    convert_exports,
    summarize_outputs,
    quarantine_exports,
)
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.plans import ingest, ingest_sql
from nudgeworks.session import overridden
from nudgeworks.sources.event_table import overwrite_load_partitions, read_event_table
from nudgeworks.sources.raw_folder import restore_archive
from nudgeworks.storage import StoragePath
from tests.awkward_shop import HEADER
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    data_dir,
    make_event,
    sorted_rows,
    run_sql,
)


def make_csv_record(product_id=1):
    return f"2024-03-01 10:00:00 UTC,view,{product_id},toys,2,acme,9.5,3,s"


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
    return str(folder)


def list_visible_files(folder):
    return sorted(path.name for path in folder.iterdir() if path.name[0] not in "._")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é\t', max_size=6), min_size=1, max_size=5), min_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    csv_lines = buffer.getvalue().splitlines()
    rows = [
        {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(csv_lines)
    ]
    fields = F.transform(split_fields(F.col("line_text")), field_text)
    parsed_df = create_small_dataframe(spark, rows, schemas.EXPORT_LINES).select(
        "line_no", fields
    )
    assert [row[1] for row in sorted_rows(parsed_df)] == [
        [f or None for f in r] for r in records
    ]


@pytest.mark.parametrize("awkward", [False, True])
def test_conversion_report_matches_sql(spark, awkward_dir, awkward):
    folder = awkward_dir if awkward else data_dir("sf0.01")
    report_df = ingest.csv_to_parquet(spark, folder)
    assert_same_rows(
        report_df.drop("error"), run_sql(ingest_sql.CONVERSION_OUTCOMES, folder)
    )
    assert all((row.error is None) == row.ok for row in report_df.collect())


def test_conversion_syncs_outputs_with_valid_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    files = {
        "a.csv": [HEADER, make_csv_record(), make_csv_record()],
        "b.csv": [HEADER + "\r", make_csv_record() + "\r", ""],
        "bad.csv": [HEADER, make_csv_record(), "1,2"],
        "header.csv": [HEADER],
        "zero.csv": [],
    }
    raw_dir = write_files(tmp_path / "raw", files)
    report = index_by_key(convert_exports(spark, raw_dir, str(output_dir)), "file_path")
    assert [report[name]["row_count"] for name in files] == [2, 1, None, 0, None]
    assert list_visible_files(output_dir) == [
        "a.parquet",
        "b.parquet",
        "header.parquet",
    ]
    for name in list_visible_files(output_dir):
        assert spark.read.parquet(str(output_dir / name)).schema == schemas.EVENTS
    assert spark.read.parquet(str(output_dir / "b.parquet")).first().user_session == "s"

    write_files(
        tmp_path / "raw", {"a.csv": [HEADER, make_csv_record(7)], "b.csv": ["damaged"]}
    )
    convert_exports(spark, raw_dir, str(output_dir))
    assert list_visible_files(output_dir) == ["a.parquet", "header.parquet"]
    assert [
        row.product_id
        for row in spark.read.parquet(str(output_dir / "a.parquet")).collect()
    ] == [7]


def test_conversion_report_describes_errors(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"mixed.csv": [HEADER, "1,2", make_csv_record("x"), make_csv_record("y")]},
    )
    # Simulate a record saved in the wrong encoding.
    (tmp_path / "raw/latin.csv").write_text(
        f"{HEADER}\n{make_csv_record()}é", encoding="latin-1"
    )
    report_df = convert_exports(spark, raw_dir, f"{tmp_path}/out")
    assert sorted_rows(report_df.select("file_path", "error")) == [
        ("latin.csv", "1 record(s) with bad encoding"),
        ("mixed.csv", "1 record(s) with bad fields, 2 record(s) with bad product_id"),
    ]


def test_unreadable_file_does_not_block_other_files(spark, tmp_path):
    # Hadoop cannot open a local file with a colon in its name.
    raw_dir = write_files(
        tmp_path / "raw",
        dict.fromkeys(["10:30.csv", "a.csv"], [HEADER, make_csv_record()]),
    )
    assert sorted_rows(convert_exports(spark, raw_dir, f"{tmp_path}/out")) == [
        ("10:30.csv", False, None, None, "the file is empty or cannot be opened"),
        ("a.csv", True, "a.parquet", 1, None),
    ]


def test_folder_without_exports_returns_empty_report(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"notes.txt": ["hello"]})
    assert convert_exports(spark, raw_dir, f"{tmp_path}/out").isEmpty()


def test_conversion_preserves_unrelated_files(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.csv": [HEADER, make_csv_record()]})
    shared_dir = write_files(tmp_path / "shared", {"features.parquet": ["precious"]})
    for output_dir in (shared_dir, raw_dir, str(tmp_path)):
        assert convert_exports(spark, raw_dir, output_dir).first().row_count == 1
    assert list_visible_files(tmp_path / "raw") == ["a.csv", "a.parquet"]
    assert (tmp_path / "shared/features.parquet").read_text() == "precious"


def test_conversion_and_feature_jobs_handle_special_file_names(spark, tmp_path):
    stems = ["_x", ".y", "day=2", "a [1]+50%", "выгрузка_событий_магазина_апрель"]
    files = {
        f"{stem}.csv": ["\ufeff" + HEADER, *[make_csv_record()] * 100] for stem in stems
    }
    raw_dir = write_files(tmp_path / "raw", files)
    events_dir = f"{tmp_path}/events"
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        end_to_end_rows = sorted_rows(
            build_features_from_exports(
                spark, raw_dir, events_dir, f"{tmp_path}/chained"
            )
        )
    expected_outputs = sorted((f"{stem}.parquet", 100, 950) for stem in stems)
    assert sorted_rows(summarize_outputs(spark, events_dir)) == expected_outputs
    assert (
        sorted_rows(build_features(spark, events_dir, f"{tmp_path}/features"))
        == end_to_end_rows
    )
    assert end_to_end_rows[0][:3] == ("s", 3, 500)


def test_incremental_load_only_updates_outputs_of_its_valid_files(spark, tmp_path):
    events_dir = f"{tmp_path}/events"
    one_row_csv = [HEADER, make_csv_record()]
    two_row_csv = [HEADER, make_csv_record(), make_csv_record()]
    first_batch_dir = write_files(
        tmp_path / "first",
        dict.fromkeys(["sep.csv", "oct.csv", "nov.csv"], one_row_csv),
    )
    second_batch_dir = write_files(
        tmp_path / "second",
        {"oct.csv": ["bad"], "nov.csv": two_row_csv, "dec.csv": two_row_csv},
    )
    add_exports(spark, first_batch_dir, events_dir)
    assert (
        add_exports(spark, second_batch_dir, events_dir)
        .filter("NOT ok")
        .first()
        .file_path
        == "oct.csv"
    )
    row_counts = dict(
        summarize_outputs(spark, events_dir)
        .select("output_name", "row_count")
        .collect()
    )
    assert row_counts == {
        "sep.parquet": 1,
        "oct.parquet": 1,
        "nov.parquet": 2,
        "dec.parquet": 2,
    }


@pytest.mark.parametrize(
    "stopped_move, rows_after", [("_converting", 1), ("_incoming", 2)]
)
def test_interrupted_conversion_loses_no_output(
    spark, tmp_path, stopped_move, rows_after
):
    events_dir = f"{tmp_path}/events"
    original_move = StoragePath.move_to
    add_exports(
        spark,
        write_files(tmp_path / "raw", {"a.csv": [HEADER, make_csv_record()]}),
        events_dir,
    )
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": [HEADER, make_csv_record(), make_csv_record()]}
    )

    def failing_move(path, target):
        if stopped_move in str(path):
            raise Stopped
        original_move(path, target)

    with mock.patch.object(StoragePath, "move_to", failing_move), pytest.raises(
        Stopped
    ):
        add_exports(spark, raw_dir, events_dir)
    add_exports(spark, write_files(tmp_path / "nothing", {}), events_dir)
    assert spark.read.parquet(f"{events_dir}/a.parquet").count() == rows_after


def test_conversion_reads_raw_input_once(spark, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": [HEADER, *[make_csv_record()] * 50_000]}
    )
    bytes_before = get_bytes_read()
    file_size = (tmp_path / "raw/a.csv").stat().st_size
    convert_exports(spark, raw_dir, f"{tmp_path}/events")
    assert file_size <= get_bytes_read() - bytes_before < 1.2 * file_size


def test_feature_job_raises_when_no_file_converts(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"a.csv": [HEADER, make_csv_record(), make_csv_record("x")]}
    )
    with pytest.raises(MissingInputError, match="could be converted"):
        build_features_from_exports(
            spark, raw_dir, f"{tmp_path}/events", f"{tmp_path}/features"
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    invalid_line_nos = [2, 137, 138, 400]
    lines = [HEADER] + [
        make_csv_record("x" if line_no in invalid_line_nos else line_no)
        for line_no in range(2, 401)
    ]
    raw_dir = write_files(
        tmp_path / "raw", {"big.csv": lines, "wrong.csv": ["a,b", "a,b"]}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        quarantined_df = quarantine_exports(spark, raw_dir, f"{tmp_path}/quarantine")
    expected = [
        ("big.csv", line_no, "product_id", make_csv_record("x"))
        for line_no in invalid_line_nos
    ]
    assert sorted_rows(quarantined_df) == [*expected, ("wrong.csv", 1, "header", "a,b")]


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_restore_archive_writes_lines_in_order(
    table, as_if_large, tmp_path, can_concatenate
):
    lines = [
        dict(file_path="old/a.csv", line_no=n, line_text=str(n))
        for n in range(300, 0, -1)
    ]
    with mock.patch.object(
        StoragePath, "can_concatenate", return_value=can_concatenate
    ):
        assert list(restore_archive(table("export_lines", lines), str(tmp_path))) == [
            "old/a.csv"
        ]
    assert (tmp_path / "old/a.csv").read_text().split() == [
        str(n) for n in range(1, 301)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["old"]


def test_reload_overwrites_only_its_load_date_partitions(spark, table, tmp_path):
    events_dir = f"{tmp_path}/events"

    def load_batch(day, *event_times):
        overwrite_load_partitions(
            table("shop_events", [make_event(t, "view", day=day) for t in event_times]),
            events_dir,
        )

    load_batch(1, "2024-03-01 08:00:00", "2024-03-01 08:00:00")
    load_batch(2, "2024-03-01 09:00:00", "2024-03-02 09:00:00", "unreadable")
    assert read_event_table(spark, events_dir).count() == 5
    load_batch(2, "2024-03-02 10:00:00")
    stored_df = read_event_table(spark, events_dir).select(
        F.hour("event_time"), "load_date"
    )
    first_load_date = datetime.date(2024, 3, 1)
    second_load_date = datetime.date(2024, 3, 2)
    assert sorted_rows(stored_df) == [
        (8, first_load_date),
        (8, first_load_date),
        (10, second_load_date),
    ]
