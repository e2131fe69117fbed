"""Tests that streaming results match batch results regardless of arrival order, batching or failures."""

import json
import math
import os
import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from nudgeworks import schemas
from nudgeworks.errors import MissingInputError
from nudgeworks.jobs.features import build_features
from nudgeworks.operators.trees import Node, TreeEnsemble
from nudgeworks.plans import segments, streams
from nudgeworks.plans import streams_sql as sql
from nudgeworks.sources.models import SavedModel
from nudgeworks.sources.tables import load, write_table
from nudgeworks.streaming.carts import CartAbandonment, CartNudges
from nudgeworks.streaming.experiments import ExposurePurchases, LiveTests
from nudgeworks.streaming.features import SessionSignals, UserProfiles
from nudgeworks.streaming.ingest import ExportIngest
from nudgeworks.streaming.scoring import NudgeMix, RequestHealth, RequestScoring
from tests import awkward_shop
from tests.support import (
    at,
    index_by_key,
    make_event,
    sorted_rows,
    stopping_at_commit,
    write_parquet,
)


class StreamingJobHarness:
    """Run a streaming job against one source directory per table, recreating the job on each run."""

    def __init__(self, spark, folder, job_class, *tables):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.tables = tables
        self.numbers = count()

    def land(self, *deliveries):
        for table_name, rows in zip(self.tables, deliveries, strict=True):
            file_path = self.folder / table_name / f"{next(self.numbers)}.parquet"
            write_parquet(file_path, rows, schemas.TABLES[table_name])
        return self

    def run(self, *job_args):
        self.job = self.job_class(self.spark, f"{self.folder}/job", *job_args)
        input_streams = self.job.watch(
            *(f"{self.folder}/{table_name}" for table_name in self.tables)
        )
        self.job.start(*input_streams, state_partitions=2).awaitTermination()
        return self.job.result()


STREAMING_JOB_CASES = [
    (UserProfiles, ["shop_events"], "profiles", sql.USER_PROFILE_STREAM),
    (SessionSignals, ["shop_events"], "sessions", sql.SESSION_SIGNALS_STREAM),
    (CartNudges, ["shop_events"], "decisions", sql.CART_NUDGES_STREAM),
    (CartAbandonment, ["shop_events"], "alerts", sql.CART_ABANDONMENT_STREAM),
    (RequestScoring, ["score_requests"], "answers", sql.SCORE_REQUESTS_STREAM),
    (RequestHealth, ["score_requests"], "totals", sql.REQUEST_HEALTH_STREAM),
    (NudgeMix, ["prediction_log"], "totals", sql.NUDGE_MIX_STREAM),
    (LiveTests, ["exposures"], "totals", sql.AB_TEST_STREAM),
    (
        ExposurePurchases,
        ["exposures", "shop_events"],
        "matches",
        sql.EXPOSURE_PURCHASES_STREAM,
    ),
]


def test_new_model_does_not_rescore_earlier_requests(spark, tmp_path):
    def make_request(
        request_id, body=json.dumps(dict.fromkeys(schemas.MODEL_INPUTS, 1))
    ):
        return {"request_id": request_id, "received_at": at("2024-04-08"), "body": body}

    old_model, new_model = (
        SavedModel(run_id, TreeEnsemble(0.0, [[Node(leaf=1.0)]]))
        for run_id in ("old", "new")
    )
    harness = StreamingJobHarness(spark, tmp_path, RequestScoring, "score_requests")
    harness.land([make_request(1), make_request(1), make_request(2, "{")]).run(
        old_model
    )
    responses_df = harness.land(
        [make_request(1), make_request(2, "{"), make_request(3)]
    ).run(new_model)
    assert sorted_rows(responses_df.select("request_id", "run_id")) == [
        (1, "old"),
        (3, "new"),
    ]
    quarantined_df = harness.job.quarantine.rows().select(
        "request_id", "body", "bad_fields"
    )
    assert sorted_rows(quarantined_df) == [(2, "{", ",".join(schemas.MODEL_INPUTS))]


def test_abandonment_alert_fires_after_timeout_and_is_retracted_by_late_purchase(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, CartAbandonment, "shop_events")
    initial_events = [
        make_event("2024-03-01 10:00:00", "cart"),
        make_event("2024-03-01 10:30:00", "view", "other"),
    ]
    assert sorted_rows(harness.land(initial_events).run()) == []
    alerts_df = harness.land([make_event("2024-03-01 10:30:01", "view", "other")]).run()
    assert sorted_rows(alerts_df) == [("s", 1, at("2024-03-01 10:00:00"), False)]
    assert (
        sorted_rows(harness.land([make_event("2024-03-01 10:30:00", "purchase")]).run())
        == []
    )


def test_exports_are_ingested_exactly_once_regardless_of_file_age(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    job = ExportIngest(spark, f"{tmp_path}/job")
    (raw_dir / "a.csv").write_text(f"{awkward_shop.HEADER}\nt,view,1,,,,,,s\nbroken\n")
    with stopping_at_commit("events"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.start(*job.watch(str(raw_dir))).awaitTermination()
    (raw_dir / "b.csv").write_text(f"{awkward_shop.HEADER}\nt,view,2,,,,,,s\n")
    os.utime(raw_dir / "b.csv", (1e9, 1e9))
    job.start(*job.watch(str(raw_dir))).awaitTermination()
    assert sorted_rows(job.result().select("file_path", "product_id")) == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]
    assert sorted_rows(job.quarantine.rows()) == [("a.csv", 3, "fields", "broken")]


def test_hidden_exports_are_ingested_exactly_once_and_included_in_features(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for file_names in (["_a.csv"], ["b.csv", ".c.csv"], []):
        for name in file_names:
            record = f"2024-03-01 10:00:00,view,1,,,,,,{name}"
            (raw_dir / name).write_text(f"{awkward_shop.HEADER}\n{record}\nbroken\n")
        job = ExportIngest(spark, f"{tmp_path}/job")
        job.start(*job.watch(str(raw_dir))).awaitTermination()
    write_table(job.result(), f"{tmp_path}/events")
    features_df = build_features(spark, f"{tmp_path}/events", f"{tmp_path}/features")
    file_names = [".c.csv", "_a.csv", "b.csv"]
    assert sorted_rows(features_df.select("user_session", "session_depth")) == [
        (name, 1) for name in file_names
    ]
    assert sorted_rows(job.quarantine.rows()) == [
        (name, 3, "fields", "broken") for name in file_names
    ]


def test_streaming_centroids_include_all_complete_sessions(spark, awkward_dir):
    centroids = index_by_key(
        streams.adaptive_segments_stream(spark, awkward_dir), "archetype"
    )
    complete_count = segments.drop_incomplete_rows(spark, awkward_dir).count()
    assert (
        len(centroids) == 3
        and sum(centroid["sessions"] for centroid in centroids.values())
        == complete_count
    )
    assert (
        max(centroids, key=lambda archetype: centroids[archetype]["session_depth"])
        == "Researcher"
    )


def test_results_are_readable_between_micro_batches(spark, tmp_path):
    source_dir = tmp_path / "events"
    source_dir.mkdir()
    job = UserProfiles(spark, f"{tmp_path}/job")
    original_conf = spark.conf.getAll
    query = job.start(
        *job.watch(str(source_dir)), every="100 milliseconds", state_partitions=1
    )
    try:
        for day in (1, 2):
            events = [make_event(f"2024-03-0{day} 10:00:00", "view")]
            staging_path = write_parquet(tmp_path / "draft", events, schemas.EVENTS)
            os.rename(staging_path, source_dir / f"{day}.parquet")
            query.processAllAvailable()
            assert job.result().first().return_visit_frequency == day
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_watch_raises_for_missing_source_dir(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        UserProfiles(spark, f"{tmp_path}/job").watch(f"{tmp_path}/absent")
