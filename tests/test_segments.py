import logging

import numpy as np
import pytest
from nudgeworks.plans import segments
from nudgeworks.schemas import CLUSTER, FEATURES
from tests.support import assert_same_rows, data_dir


def standardize_features(pdf):
    points = pdf[FEATURES].to_numpy(float)
    return (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(2)


def best_inertia(points, k, n_init=10):
    """Return the lowest inertia from `n_init` runs of a reference k-means++ implementation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            min_sq_dists = squared_distances(points, centroids).min(1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(1)
            centroids = np.array(
                [points[labels == n].mean(0) for n in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(1).sum())
    return min(inertias)


def test_segments_are_converged_low_inertia_clusters_in_canonical_order(spark):
    segments_df = segments.segment_sessions(spark, data_dir("sf0.01"))
    assert_same_rows(
        segments_df.drop(CLUSTER),
        segments.drop_incomplete_rows(spark, data_dir("sf0.01")),
    )
    segments_pdf = segments_df.toPandas()
    points = standardize_features(segments_pdf)
    labels = segments_pdf[CLUSTER].to_numpy()
    sq_dists = squared_distances(
        points, np.array([points[labels == n].mean(0) for n in range(3)])
    )
    assert (sq_dists.argmin(1) == labels).mean() >= 0.99
    assert sq_dists[np.arange(len(points)), labels].sum() <= 1.3 * best_inertia(
        points, 3
    )
    cluster_means = segments_pdf.groupby(CLUSTER)[FEATURES].mean()
    assert cluster_means.session_depth.idxmax() == 0
    assert (
        cluster_means.session_avg_hesitation_time[1]
        <= cluster_means.session_avg_hesitation_time[2]
    )


def test_elbow_reports_converged_low_inertia_clusters_for_each_k(spark):
    points = standardize_features(
        segments.drop_incomplete_rows(spark, data_dir("sf0.01")).toPandas()
    )
    elbow_pdf = (
        segments.segment_elbow(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("cluster_no")
    )
    assert sorted(set(elbow_pdf.k)) == list(range(1, 9))
    for k, fit_pdf in elbow_pdf.groupby("k"):
        centroids = fit_pdf[FEATURES].to_numpy()
        sq_dists = squared_distances(points, centroids)
        labels = sq_dists.argmin(1)
        assert (
            list(fit_pdf.cluster_no) == list(range(k))
            and fit_pdf.sessions.is_monotonic_decreasing
        )
        assert list(fit_pdf.sessions) == list(np.bincount(labels))
        assert list(fit_pdf.inertia) == pytest.approx(
            np.bincount(labels, sq_dists.min(1))
        )
        assert fit_pdf.inertia.sum() <= 1.3 * best_inertia(points, k)
        for cluster_no, centroid in enumerate(centroids):
            assert (
                np.linalg.norm(points[labels == cluster_no].mean(0) - centroid) <= 0.05
            )
