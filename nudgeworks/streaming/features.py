"""User and session features, updated incrementally from the event stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators import features
from nudgeworks.operators.events import roll_up, to_activity
from nudgeworks.sources.incremental import UpsertTable, AppendOnlyTable
from nudgeworks.streaming.base import StreamJob


class UserProfiles(StreamJob):
    """Maintains each user's visit days, cart churn rate, average purchase price and last visit."""

    reads = [schemas.EVENTS]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/profiles", ["user_id"])

    def prepare(self, events: DataFrame) -> DataFrame:
        activity = to_activity(events.filter(F.col("user_id").isNotNull()))
        return features.user_profiles(activity).select(
            "user_id",
            "return_visit_frequency",
            "cart_churn_rate",
            "hist_avg_purchase_price",
            "last_seen",
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.table.commit(rows, batch_id)

    def result(self) -> DataFrame:
        return self.table.current()


class SessionSignals(StreamJob):
    """Maintains each session's start time, depth, hesitation time and category focus.

    These features need multi-level aggregation, and a crawler's session has too many products for
    a single state store entry. Pre-aggregated activity is therefore written to an append-only
    table, from which each batch recomputes the affected sessions.
    """

    reads = [schemas.EVENTS]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._roll_up = partial(
            roll_up, keys=["user_session", *features.SESSION_FACETS]
        )
        self._activity = AppendOnlyTable(
            spark, f"{folder}/activity", self._roll_up, [["user_session"]]
        )
        self.table = UpsertTable(spark, f"{folder}/sessions", ["user_session"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return to_activity(events.filter(F.col("user_session").isNotNull()))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._activity.commit(self._roll_up(rows), batch_id)
        signals = features.session_signals(
            self._activity.touched(["user_session"])
        ).select(
            "user_session",
            "session_start",
            "session_depth",
            "session_avg_hesitation_time",
            features.category_focus().alias("category_focus_ratio"),
        )
        self.table.commit(features.fill_defaults(signals), batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
