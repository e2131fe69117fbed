"""Streaming updates of segment centroids to track behavioural drift."""

import math
from dataclasses import replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators.clustering import Members, members
from nudgeworks.operators.scaling import row_count
from nudgeworks.operators.screening import filter_complete_rows
from nudgeworks.operators.segments import (
    ClusterMoments,
    Point,
    Segmentation,
    archetype_of,
    canonical_numbers,
    cluster_means,
    with_coordinates,
)
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.schemas import CLUSTER, FEATURES
from nudgeworks.sources.incremental import UpsertTable
from nudgeworks.streaming.base import StreamJob

_CENTROID_SCHEMA = schemas.build_schema(
    psychographic_cluster=schemas.INT,
    sessions=schemas.LONG,
    weight=schemas.DOUBLE,
    drift=schemas.DOUBLE,
    **dict.fromkeys(FEATURES, schemas.DOUBLE),
)


class _Segment(NamedTuple):
    centre: Point
    weight: float
    sessions: int

    def absorb(self, new_members: Members | None, decay_factor: float) -> Self:
        """Return the segment with its weight scaled by `decay_factor` and `new_members` added."""
        if new_members is None:
            return self._replace(weight=self.weight * decay_factor)
        weight = self.weight * decay_factor + new_members.sessions
        step_size = new_members.sessions / weight
        centroid = [
            old + (mean - old) * step_size
            for old, mean in zip(self.centre, new_members.mean)
        ]
        return _Segment(centroid, weight, self.sessions + new_members.sessions)


class AdaptiveSegments(StreamJob):
    """Streaming k-means that starts from existing segments and keeps their archetype names.

    Each batch moves every centroid towards the mean of its new sessions. Historical weight halves
    every `half_life` sessions, which defaults to the number of sessions the segments were fitted
    on. Feature scaling is fixed, and a restart resumes from the stored centroids regardless of
    the `clusters` passed in.

    The result has one row per segment: the number of `sessions` processed, its `weight`, its
    `drift` from the initial centroid in standard deviations, and its unscaled centroid.
    """

    reads = [schemas.SESSION_FEATURES]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clusters: ClusterMoments,
        half_life: float | None = None,
    ):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/centres", [CLUSTER])
        id_mapping = canonical_numbers(cluster_means(clusters))
        baseline = Segmentation.of_clusters(clusters).renumbered(id_mapping)
        sizes = {
            new_id: row_count(clusters[old_id]) for old_id, new_id in id_mapping.items()
        }
        self._half_life = half_life or sum(sizes.values())
        segments = [_Segment(baseline.centres[n], sizes[n], 0) for n in sorted(sizes)]
        self._first_state = {"start": baseline.to_json(), "segments": segments}

    def segmentation(self) -> Segmentation:
        """Return a segmentation that assigns sessions using the current centroids."""
        baseline, segments = self._state()
        return replace(
            baseline, centres={n: segment.centre for n, segment in enumerate(segments)}
        )

    def prepare(self, sessions_df: DataFrame) -> DataFrame:
        return filter_complete_rows(sessions_df).select(*FEATURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        baseline, segments = self._state()
        new_members = members(
            with_coordinates(batch_df, baseline.scaling), self.segmentation().centres
        )
        decay_factor = 0.5 ** (
            sum(group.sessions for group in new_members.values()) / self._half_life
        )
        segments = [
            segment.absorb(new_members.get(n), decay_factor)
            for n, segment in enumerate(segments)
        ]
        rows = [
            _segment_to_row(n, segment, baseline) for n, segment in enumerate(segments)
        ]
        state = {"start": baseline.to_json(), "segments": segments}
        self.table.commit(
            create_small_dataframe(self.spark, rows, _CENTROID_SCHEMA).coalesce(1),
            batch_id,
            state,
        )

    def result(self) -> DataFrame:
        archetype = archetype_of(F.col(CLUSTER)).alias("archetype")
        return self.table.current().select(
            CLUSTER, archetype, *_CENTROID_SCHEMA.names[1:]
        )

    def _state(self) -> tuple[Segmentation, list[_Segment]]:
        state = self.table.note or self._first_state
        return Segmentation.from_json(state["start"]), [
            _Segment(*s) for s in state["segments"]
        ]


def _segment_to_row(cluster_id: int, segment: _Segment, baseline: Segmentation) -> dict:
    scaled_features = zip(baseline.scaling.items(), segment.centre)
    means = {
        name: stats.mean + z * stats.deviation for (name, stats), z in scaled_features
    }
    drift = math.dist(baseline.centres[cluster_id], segment.centre)
    return {CLUSTER: cluster_id, "drift": drift, **segment._asdict(), **means}
