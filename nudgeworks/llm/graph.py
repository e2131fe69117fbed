"""Distributed connected components, computed without collecting the graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.operators.joins import skew_left_join
from nudgeworks.session import materialize, ship_package

EDGE_SCHEMA = "node long, parent long"
MAX_EDGES_IN_MEMORY = 500_000


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each `left`/`right` pair and return the smallest index in each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node, where `parent` is its component's smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn each component into a
    star in a polylogarithmic number of rounds, without increasing the edge count. Each task also
    contracts up to `MAX_EDGES_IN_MEMORY` edges locally, which eliminates most rounds. The edges
    are materialized after every round.
    """
    ship_package(edges.sparkSession)
    edges = materialized = materialize(edges)
    while True:
        num_tasks = max(1, math.ceil(materialized.count() / MAX_EDGES_IN_MEMORY))
        edges = materialized = materialize(
            edges.distinct()
            .coalesce(num_tasks)
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        node_stats = _summarize_neighbours(edges)
        if node_stats.filter("degree > 1").isEmpty():
            return edges
        parent_stats = node_stats.withColumnRenamed("node", "parent")
        edges = skew_left_join(edges, parent_stats, ["parent"], "degree", ["node"])
        edges = edges.select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        ).distinct()
        edges = skew_left_join(
            edges, _summarize_neighbours(edges), ["node"], "degree", ["parent"]
        ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")


def with_component_representatives(
    nodes: DataFrame, edges: DataFrame, member_col: str
) -> DataFrame:
    """Add `leader`, the smallest `member_col` value in the component. Expects one row per `node`."""
    with_roots = nodes.join(find_connected_components(edges), "node", "left")
    with_roots = materialize(
        with_roots.withColumn("parent", F.coalesce("parent", "node"))
    )
    representatives = with_roots.groupBy("parent").agg(
        F.min(member_col).alias("leader"), F.count("*").alias("n")
    )
    return skew_left_join(with_roots, representatives, ["parent"], "n", ["node"]).drop(
        "parent"
    )


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour and the degree of each node that has a smaller neighbour."""
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.filter("lowest IS NOT NULL")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = nodes[union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)
