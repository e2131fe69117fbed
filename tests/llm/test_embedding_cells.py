from unittest import mock

import numpy as np
import pytest

from nudgeworks.llm import embedding_cells
from nudgeworks.llm.embedding_cells import cluster_embeddings, spherical_kmeans
from tests.llm.support import (
    make_df,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("width, noise", [(4, 0.3), (64, 0.14)])
def test_partitioned_similarity_search_matches_brute_force(spark, width, noise):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(150, width))
    # Skew a third of the rows towards one centroid and include some exact duplicates.
    points = centroids[np.r_[np.zeros(300, int), rng.integers(150, size=600)]]
    points += noise * rng.normal(size=points.shape)
    points[::10] = points[1::10]
    labels = rng.integers(2, size=len(points))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    df = make_df(
        spark, zip(range(900), points.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    with mock.patch.object(embedding_cells, "_VALUES_AT_ONCE", 40 * width):
        actual = sorted(cluster_embeddings(df).collect())
    assert adjacency.sum() > 1000
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]


def test_invalid_or_incompatible_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    similar_rows = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, -0.0], 1),
        (31, [1e-300, -0.0], 1),
    ]
    # The cosine similarity of the first two vectors is exactly 49/50.
    boundary_rows = [
        (40, [1.0, 0, 0, 0], 1),
        (41, [49.0, 7, 7, 1], 1),
        (42, [48.99, -7, -7, -1], 1),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(
            make_df(spark, rows + similar_rows + boundary_rows, EMBEDDING_SCHEMA)
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_spherical_kmeans_recovers_known_centroids():
    rng = np.random.default_rng(0)
    points = np.tile(np.eye(3), (200, 1)) + 0.1 * rng.normal(size=(600, 3))
    centroids = spherical_kmeans(
        points / np.linalg.norm(points, axis=1, keepdims=True), 3
    )
    assert np.allclose(centroids, np.eye(3), atol=0.03)
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1)
