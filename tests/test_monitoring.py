"""Tests for approximate metric error bounds, calibration, model evaluation and drift."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nudgeworks.operators.calibration import (
    apply_calibration,
    calibration_report,
    fit_calibration,
)
from nudgeworks.operators.drift import (
    feature_correlations,
    feature_drift,
    request_drift,
)
from nudgeworks.operators.evaluation import metrics_by_segment, roc_auc, threshold_sweep
from nudgeworks.operators.sketches import PERCENTS, approx_reach
from nudgeworks.plans import ingest_sql, monitoring
from nudgeworks.schemas import FEATURES, LABEL, PROBABILITY
from nudgeworks.session import overridden
from tests.support import (
    data_dir,
    pairwise_auc,
    sorted_rows,
    run_sql,
    make_session,
    write_data_dir,
)


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "shared" else awkward_dir


def test_quantile_estimates(spark, folder):
    features_pdf = pd.read_parquet(f"{folder}/stored_features.parquet")
    actual = sorted_rows(monitoring.approx_feature_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (f, p) for f in sorted(FEATURES[:7]) for p in PERCENTS
    ]
    for feature, percentile, count, estimate in actual:
        values = features_pdf[feature][np.isfinite(features_pdf[feature])].to_numpy()
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_weekly_auc_estimates(spark, folder):
    log_pdf = pd.read_parquet(f"{folder}/prediction_log.parquet").drop_duplicates()
    log_pdf = log_pdf.dropna(subset=[PROBABILITY, LABEL])
    weekly_groups = log_pdf.groupby(
        ["run_id", log_pdf.served_at.dt.to_period("W").dt.start_time.dt.date]
    )
    actual = sorted_rows(monitoring.approx_roc_auc(spark, folder))
    for row, (key, week_pdf) in zip(actual, weekly_groups, strict=True):
        positives = week_pdf[LABEL].sum()
        assert row[:4] == (*key, positives, len(week_pdf) - positives)
        if 0 < positives < len(week_pdf):
            assert row[4] == pytest.approx(
                pairwise_auc(week_pdf[PROBABILITY], week_pdf[LABEL]), abs=0.001
            )
        else:
            assert row[4] is None


def test_reach_estimates(spark, folder):
    events_pdf = (
        run_sql(ingest_sql.TYPED_EVENT_TABLE, folder)
        .to_pandas()
        .dropna(subset="event_date")
    )
    actual = sorted_rows(monitoring.approx_reach(spark, folder))
    for row, (date, day_pdf) in zip(
        actual, events_pdf.groupby("event_date"), strict=True
    ):
        week_pdf = events_pdf[
            events_pdf.event_date.between(date - datetime.timedelta(6), date)
        ]
        exact_counts = (
            day_pdf.user_id.nunique(),
            day_pdf.user_session.nunique(),
            week_pdf.user_id.nunique(),
        )
        assert row[:2] == (date, len(day_pdf))
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_reach_ignores_order_and_duplicates_at_high_cardinality(spark):
    events_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "'2024-03-01 10:00:00' AS event_time",
        "id AS user_id",
        "string(id) AS user_session",
    )
    [baseline] = sorted_rows(approx_reach(events_df))
    [with_duplicates] = sorted_rows(
        approx_reach(events_df.union(events_df).repartition(5))
    )
    assert baseline[2:] == with_duplicates[2:] == pytest.approx((50_000,) * 3, rel=0.05)


def test_heavy_hitter_estimates(spark, folder):
    actual = monitoring.heavy_users_and_sessions(spark, folder).collect()
    for kind, key_col in (("user", "user_id"), ("session", "user_session")):
        sql = f"SELECT {key_col}::TEXT, count(*) FROM shop_events WHERE {key_col} IS NOT NULL GROUP BY 1"
        exact_counts = dict(sorted_rows(run_sql(sql, folder)))
        total = sum(exact_counts.values())
        heavy_hitters = {row.key_value: row for row in actual if row.key_kind == kind}
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert row.total_events == total and exact_counts[value] >= 0.001 * total
            assert abs(row.event_estimate - exact_counts[value]) <= 0.001 * total


@pytest.mark.parametrize(
    "query",
    [
        monitoring.approx_feature_quantiles,
        monitoring.approx_reach,
        monitoring.heavy_users_and_sessions,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []


def test_calibration_applies_to_unseen_scores(table):
    def make_predictions(*pairs):
        rows = [
            {"run_id": "r", PROBABILITY: score, LABEL: label} for score, label in pairs
        ]
        return table("prediction_log", rows)

    calibration_df = fit_calibration(
        make_predictions((0.2, 0), (0.4, 1), (0.5, 0), (0.8, 1))
    )
    unseen_df = make_predictions(*((p, None) for p in (0.0, 0.39, 0.4, 0.79, 1.0)))
    calibrated_df = apply_calibration(unseen_df, calibration_df).select(
        PROBABILITY, "calibrated_probability"
    )
    assert [value for _, value in sorted_rows(calibrated_df)] == [
        0.0,
        0.0,
        0.5,
        0.5,
        1.0,
    ]
    other_run_df = apply_calibration(
        unseen_df.withColumn("run_id", F.lit("other")), calibration_df
    )
    assert sorted_rows(other_run_df.select("calibrated_probability")) == [(None,)] * 5


def make_prediction_log(table, **runs):
    rows = (
        {"run_id": run_id, PROBABILITY: p, LABEL: y}
        for run_id in runs
        for p, y in runs[run_id]
    )
    return table("prediction_log", rows)


def test_calibration_with_small_arrow_batches_matches_closed_form(spark, table):
    rng = np.random.default_rng(1)
    scores = np.sort(rng.random(11_000))
    labels = (rng.random(len(scores)) < 0.5 + 0.4 * np.sin(8 * scores) * scores).astype(
        int
    )
    # Isotonic regression: fit[i] = max over start <= i of min over end > i of mean(labels[start:end]).
    expected = np.zeros(len(scores))
    for start in range(len(scores)):
        means = np.cumsum(labels[start:]) / np.arange(1, len(scores) - start + 1)
        expected[start:] = np.maximum(
            expected[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    predictions_df = make_prediction_log(
        table, a=zip(scores, labels), b=[(0.1, 1), (0.2, 0)]
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        calibrated_pdf = apply_calibration(
            predictions_df, fit_calibration(predictions_df)
        ).toPandas()
    actual = calibrated_pdf.sort_values(["run_id", PROBABILITY]).calibrated_probability
    assert np.allclose(actual, [*expected, 0.5, 0.5])


def test_auc_counts_ties_as_half_and_is_null_for_single_class(table):
    predictions_df = make_prediction_log(
        table, a=[(0.2, 0), (0.5, 0), (0.5, 1), (0.9, 1)], b=[(0.3, 0)]
    )
    assert sorted_rows(roc_auc(predictions_df, ["run_id"])) == [
        ("a", 2, 2, 0.875),
        ("b", 0, 1, None),
    ]


def test_score_at_threshold_predicts_negative_and_zero_division_returns_zero(table):
    expected_metrics = (0, 0, 0, 1, 0.0, 0.0, 1.0, pytest.approx(math.log(2)))
    actual = sorted_rows(metrics_by_segment(make_prediction_log(table, a=[(0.5, 0)])))
    assert actual == [
        ("a", "all", *expected_metrics),
        ("a", "unknown", *expected_metrics),
    ]


def test_threshold_sweep_includes_endpoints_and_nudges_strictly_below_threshold(table):
    actual = sorted_rows(
        threshold_sweep(make_prediction_log(table, a=[(0.0, 0), (0.29, 1), (1.0, 0)]))
    )
    assert [row[1] for row in actual] == list(range(101))
    assert [actual[percent][2:] for percent in (0, 1, 29, 30, 100)] == [
        (0, 0, 1 / 3, 1.0),
        (1, 0, 0.5, 1.0),
        (1, 0, 0.5, 1.0),
        (2, 1, 0.0, 0.0),
        (2, 1, 0.0, 0.0),
    ]


def test_tied_scores_share_decile_and_lift_is_null_without_positives(table):
    predictions_df = make_prediction_log(
        table, a=[(0.75, 1), (0.25, 1), (0.25, 0), (0.25, 0)], b=[(0.5, 0)]
    )
    assert sorted_rows(calibration_report(predictions_df)) == [
        ("a", 1, 1, 0.75, 1.0, 2.0),
        ("a", 3, 3, 0.25, 1 / 3, 2 / 3),
        ("b", 1, 1, 0.5, 0.0, None),
    ]


def make_training_sessions(table, *pairs):
    rows = [
        make_session("s", return_visit_frequency=visit_days, session_depth=depth)
        for visit_days, depth in pairs
    ]
    return table("training_sessions", rows)


def test_correlations_average_tied_ranks_and_are_null_for_constant_features(table):
    actual = sorted_rows(
        feature_correlations(make_training_sessions(table, (1, 0), (1, 1), (4, 8)))
    )
    non_null_rows = [row for row in actual if row[2:] != (None, None)]
    expected = pytest.approx(15 / math.sqrt(228)), pytest.approx(math.sqrt(3) / 2)
    assert len(actual) == 28 and non_null_rows == [
        ("return_visit_frequency", "session_depth", *expected)
    ]


def test_drift_puts_boundary_values_in_lower_bin_and_has_null_mean_for_empty_input(
    table,
):
    baseline_df = make_training_sessions(table, (1, 5), (1, 5), (1, 5))
    drift_row = sorted_rows(
        feature_drift(
            baseline_df, make_training_sessions(table, (1, 5), (1, 6), (1, 7))
        )
    )[-1]
    assert drift_row == (
        "session_depth",
        2,
        pytest.approx(math.log(35 / 3) / 2),
        5.0,
        6.0,
    )
    assert sorted_rows(feature_drift(baseline_df, make_training_sessions(table)))[-1][
        3:
    ] == (5.0, None)
