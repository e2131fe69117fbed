"""Training should use few partitions: each costs the driver a task and a result per iteration."""

from unittest import mock

import pytest
from pyspark.ml.clustering import KMeans

from nudgeworks.operators import shapes
from nudgeworks.plans import segments
from tests.support import Stopped, data_dir


def get_fit_partition_counts(spark, query, estimator):
    """Return the input partition counts of a query's first `fit` calls, simulating 1000x the rows."""
    with (
        mock.patch.object(shapes, "MIN_PARTITION_ROWS", 10),
        mock.patch.object(estimator, "fit", side_effect=Stopped) as mock_fit,
        pytest.raises(Stopped),
    ):
        query(spark, data_dir("sf0.001"))
    return [call.args[0].rdd.getNumPartitions() for call in mock_fit.call_args_list]


@pytest.mark.parametrize(
    "count, partitions",
    [(0, 1), (25_000, 3), (10**6, 10), (16 * 10**6, 40), (10**9, 1000)],
)
def test_partition_count_scales_with_sqrt_of_rows_until_max_partition_size(
    spark, count, partitions
):
    assert (
        shapes.repartition_for_training(
            spark.range(9), "id", count
        ).rdd.getNumPartitions()
        == partitions
    )


@pytest.mark.parametrize(
    "query, estimator",
    [
        (segments.segment_elbow, KMeans),
    ],
)
def test_training_partition_count_is_bounded(spark, query, estimator):
    assert set(get_fit_partition_counts(spark, query, estimator)) in ({6}, {7})
