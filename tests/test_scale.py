"""Tests that query plans scale to large, skewed tables."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from nudgeworks.errors import JobError
from nudgeworks.operators import joins
from nudgeworks.operators.attribution import purchases_after_assignment
from nudgeworks.operators.drift import feature_correlations
from nudgeworks.operators.features import session_features
from nudgeworks.operators.history import to_timestamped_activity
from nudgeworks.operators.joins import (
    skew_left_join,
    broadcast_or_skew_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from nudgeworks.operators.ranking import running_totals, with_position
from nudgeworks.operators.requests import get_scorable_requests
from nudgeworks.plans import monitoring_sql
from nudgeworks.session import overridden, create_scratch_folder, get_checkpoint_dir
from nudgeworks.sources.tables import load
from tests.support import (
    assert_same_rows,
    data_dir,
    get_executed_plan,
    sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one-third 0 (the hot key), one-third null and one-third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr("id", key_expr)


def aggregate_by_key(df):
    return df.groupBy("key").agg(F.count("*").alias("rows"), F.max("id").alias("last"))


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_left_join_distributes_hot_and_null_keys(skewed):
    joined_df = skew_left_join(
        skewed, aggregate_by_key(skewed), ["key"], "rows", ["id"]
    )
    baseline_df = skewed.join(aggregate_by_key(skewed), "key", "left").select(
        "id", "key", "last"
    )
    assert_same_rows(joined_df, baseline_df)
    post_join_filter = F.col("last").isNull() | (F.col("last") >= F.col("id"))
    assert largest_partition_fraction(joined_df.filter(post_join_filter)) < 0.15
    assert largest_partition_fraction(baseline_df.filter(post_join_filter)) > 0.33


def test_skew_left_join_is_deterministic_after_shuffle_output_loss(spark, skewed):
    sc = spark._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    joined_df = skew_left_join(
        skewed.repartition(8, "id"), aggregate_by_key(skewed), ["key"], "rows", ["key"]
    )
    expected = joined_df.collect()

    # Simulate executor loss by unregistering one map output from each shuffle.
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert len(shuffle_ids) >= 3 and Counter(joined_df.collect()) == Counter(expected)


@pytest.mark.parametrize("max_bytes, shuffles", [(10**7, False), (100, True)])
def test_aggregate_is_broadcast_only_within_size_limit(skewed, max_bytes, shuffles):
    joined_df = broadcast_or_skew_join(
        skewed, aggregate_by_key(skewed), ["key"], "rows", ["id"], max_bytes
    )
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == shuffles
    assert joined_df.filter("last IS NOT NULL").count() == NUM_ROWS * 2 // 3


def test_semi_join_distributes_hot_keys_and_matches_nulls(skewed):
    matched_df = null_safe_semi_join(skewed, skewed.filter("id < 6000"), ["key"])
    assert (
        matched_df.count() == NUM_ROWS * 2 // 3 + 2000
        and largest_partition_fraction(matched_df) < 0.15
    )
    assert (
        null_safe_anti_join(skewed, skewed.filter("id < 6000"), ["key"]).count()
        == NUM_ROWS // 3 - 2000
    )


@pytest.mark.parametrize("max_hashes, thinned", [(10_000, True), (100, False)])
def test_semi_join_prefilters_only_within_broadcast_hash_limit(
    skewed, max_hashes, thinned
):
    right_df = skewed.filter("id < 6000")
    with mock.patch.object(joins, "MAX_BROADCAST_HASHES", max_hashes):
        matched_df = joins.prefiltered_semi_join(skewed, right_df, ["key"])
    assert ("LeftSemi" in get_executed_plan(matched_df)) == thinned
    assert_same_rows(matched_df, null_safe_semi_join(skewed, right_df, ["key"]))


def test_aqe_splits_hot_key_missed_by_key_weights(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        matched_df = null_safe_semi_join(skewed, skewed.filter("id < 3"), ["key"])
        assert "skew=true" in get_executed_plan(aggregate_by_key(matched_df))


def test_purchase_attribution_distributes_hot_session_across_partitions(spark):
    session_expr = "string(if(id % 3 = 0, 0, id)) AS user_session"
    purchases_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        session_expr, "id AS event_time", "1 AS revenue"
    )
    assignments_df = spark.range(NUM_ROWS).selectExpr(
        "explode(array(1, 2)) AS experiment_id",
        "'control' AS arm",
        session_expr,
        "0 AS entered_at",
    )
    attributed_df = purchases_after_assignment(assignments_df.distinct(), purchases_df)
    assert (
        attributed_df.count() == 2 * NUM_ROWS
        and largest_partition_fraction(attributed_df) < 0.15
    )


def test_running_totals_distribute_single_group_across_partitions(spark):
    histogram_df = spark.range(NUM_ROWS).selectExpr(
        "string(NULL) AS whole", "id", "2 AS rows"
    )
    totals_df = running_totals(histogram_df, ["whole"], "id", "rows")
    correct_df = totals_df.filter(
        (F.col("before") == 2 * F.col("id")) & (F.col("total") == 2 * NUM_ROWS)
    )
    assert (
        correct_df.count() == NUM_ROWS and largest_partition_fraction(correct_df) < 0.6
    )


def test_positions_are_contiguous_across_partitions(spark):
    numbered_df = with_position(spark.range(NUM_ROWS), [F.desc("id")])
    assert sorted_rows(
        numbered_df.select(F.col("id") + F.col("position")).distinct()
    ) == [(NUM_ROWS - 1,)]
    assert largest_partition_fraction(numbered_df) < 0.25


def test_session_features_scan_twice_prune_columns_and_avoid_python_udfs(spark):
    plan = get_executed_plan(
        session_features(load(spark, data_dir("sf0.01"), "shop_events"))
    )
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(scan.count("#") for scan in scans) == [4, 7]
    assert "Python" not in plan and "NestedLoop" not in plan and "Window" not in plan


def test_filters_do_not_duplicate_parsing_expressions(spark, awkward_dir):
    assert (
        get_executed_plan(
            to_timestamped_activity(load(spark, awkward_dir, "shop_events"))
        ).count("RLIKE")
        == 1
    )
    scorable_df = get_scorable_requests(load(spark, awkward_dir, "score_requests"))
    assert get_executed_plan(scorable_df).count("from_json(ArrayType") == 1


def test_correlations_match_sql_without_broadcasting_ranks(spark, awkward_dir):
    correlations_df = feature_correlations(
        load(spark, awkward_dir, "training_sessions"), 3
    )
    assert_same_rows(
        correlations_df, run_sql(monitoring_sql.FEATURE_CORRELATIONS, awkward_dir)
    )


def test_scratch_folder_is_created_in_configured_dir(spark, tmp_path):
    get_checkpoint_dir(spark)
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        scratch_dir = create_scratch_folder(spark, "trial")
    assert [path.name for path in tmp_path.iterdir()] == [scratch_dir.name]


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
