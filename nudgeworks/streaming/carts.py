"""Streaming jobs for cart nudge decisions and cart abandonment alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators import abandonment, history
from nudgeworks.operators.abandonment import ITEM_KEYS, purchase_deadline
from nudgeworks.operators.events import merge_measures, to_activity, filter_valid_time
from nudgeworks.operators.features import SESSION_FACETS
from nudgeworks.operators.joins import skew_left_join
from nudgeworks.operators.nudges import DECISION, with_decision
from nudgeworks.operators.screening import is_complete
from nudgeworks.operators.segments import Segmentation
from nudgeworks.operators.trees import TreeEnsemble
from nudgeworks.schemas import CLUSTER
from nudgeworks.session import materialize
from nudgeworks.sources.incremental import UpsertTable, AppendOnlyTable
from nudgeworks.streaming.base import StreamJob

_SESSION_KEY = ["user_session"]
_USER_KEY = ["user_id"]
_SLOT_KEY = ["slot"]
_SESSION_FACET_KEY = [*_SESSION_KEY, *SESSION_FACETS]
_IS_DUE = "first_seen <= cart_time"


class CartNudges(StreamJob):
    """Selects a nudge at each session's first cart event, using point-in-time features.

    A late event updates the decisions for its own session and for its user's later carts.
    A decision whose features have become incomplete is marked as withdrawn.
    """

    reads = [schemas.EVENTS]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        segmentation: Segmentation,
        model: TreeEnsemble,
    ):
        super().__init__(spark, folder)
        self._segmentation = segmentation
        self._model = model
        self._events = AppendOnlyTable(
            spark, f"{folder}/events", lookups=[_SESSION_KEY]
        )
        self._user_ticks = AppendOnlyTable(
            spark, f"{folder}/user_ticks", history.user_ticks, [_USER_KEY]
        )
        self.table = UpsertTable(
            spark, f"{folder}/decisions", _SESSION_KEY, [_USER_KEY, _SESSION_KEY]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_time(events).select(
            "event_time", "event_type", "price", *_SESSION_FACET_KEY
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._events.commit(rows, batch_id)
        new_activity = to_activity(self._events.latest_rows())
        self._user_ticks.commit(history.user_ticks(new_activity), batch_id)

        affected_sessions = materialize(self._sessions_to_decide(new_activity))
        events = self._events.near(
            affected_sessions.filter("cart_time IS NOT NULL"), _SESSION_KEY
        )
        signals = materialize(
            history.signals_at_cart_time(affected_sessions, to_activity(events))
        )
        carts = history.with_user_features_at_cart_time(
            signals, self._user_ticks.having(signals, _USER_KEY)
        )
        segmented = self._segmentation.assign(
            carts.withColumn("withdrawn", ~is_complete())
        )
        self.table.commit(
            with_decision(segmented, self._model, only=~F.col("withdrawn")), batch_id
        )

    def result(self) -> DataFrame:
        active_decisions = self.table.current().filter(~F.col("withdrawn"))
        return active_decisions.select(
            "user_session", "user_id", "cart_time", CLUSTER, *DECISION
        )

    def _sessions_to_decide(self, new_activity: DataFrame) -> DataFrame:
        """Return the sessions affected by new events from the same session or user.

        `cart_time` is null unless it is at or after the earliest of those events.
        """
        agg_exprs = merge_measures(["first_seen", "events"])
        by_session = new_activity.dropna(subset=_SESSION_KEY).groupBy(*_SESSION_KEY)
        affected = by_session.agg(history.first_cart_time(), *agg_exprs)
        if self.table.last_batch >= 0:
            decision_cols = "user_session", "user_id", "cart_time"
            stored = self.table.near(new_activity, _USER_KEY).select(*decision_cols)
            by_user = new_activity.groupBy("user_id").agg(*agg_exprs)
            stale_decisions = skew_left_join(
                stored, by_user, _USER_KEY, "events", _SESSION_KEY
            ).filter(_IS_DUE)
            affected = materialize(
                affected.unionByName(stale_decisions, allowMissingColumns=True)
            )
            # The first cart time can only decrease, so the minimum across stored versions is correct.
            stored = self.table.having(affected, _SESSION_KEY).select(*decision_cols)
            affected = (
                affected.unionByName(stored, allowMissingColumns=True)
                .groupBy(*_SESSION_KEY)
                .agg(F.min("cart_time").alias("cart_time"), *agg_exprs)
            )
        return affected.selectExpr(
            *_SESSION_KEY,
            f"if({_IS_DUE}, cart_time, NULL) AS cart_time",
            "nvl(events, 1) AS events",
        )


class CartAbandonment(StreamJob):
    """Emits an alert for each product not purchased within 30 minutes of being added to a cart.

    Deadlines are evaluated in event time, against the maximum timestamp seen so far. A late
    purchase retracts an alert, and a late cart event updates its cart time.
    """

    reads = [schemas.EVENTS]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._slots = AppendOnlyTable(
            spark, f"{folder}/slots", abandonment.merge_slots, [ITEM_KEYS, _SLOT_KEY]
        )
        self.table = UpsertTable(spark, f"{folder}/alerts", ITEM_KEYS)

    def prepare(self, events: DataFrame) -> DataFrame:
        return abandonment.filter_item_events(events).select(
            *ITEM_KEYS, "event_type", "event_time"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        prev_max_time = _timestamp_literal(self.table.note.get("clock"))
        [(max_time_str,)] = rows.agg(
            F.greatest(F.max("event_time"), prev_max_time).cast("string")
        ).collect()
        max_time = _timestamp_literal(max_time_str)
        self._slots.commit(abandonment.aggregate_to_time_buckets(rows), batch_id)

        buckets = self._slots.latest_rows()
        if self.table.last_batch >= 0:
            first, last = (
                self.spark.range(1)
                .select(*abandonment.due_bucket_range(prev_max_time, max_time))
                .first()
            )
            due_buckets = self.spark.range(
                *(0, 0) if first is None else (first, last + 1)
            ).toDF("slot")
            due_carts = abandonment.filter_due_carts(
                self._slots.near(due_buckets, _SLOT_KEY), prev_max_time, max_time
            )
            affected_items = materialize(buckets.union(due_carts).select(*ITEM_KEYS))
            buckets = self._slots.having(affected_items, ITEM_KEYS)
        is_abandoned = ~F.col("was_bought") & (
            purchase_deadline(F.col("cart_time")) < max_time
        )
        outcomes = abandonment.cart_outcomes(buckets).withColumn(
            "abandoned", is_abandoned
        )
        self.table.commit(outcomes, batch_id, {"clock": max_time_str})

    def result(self) -> DataFrame:
        return (
            self.table.current()
            .filter("abandoned")
            .select(*ITEM_KEYS, "cart_time", "was_removed")
        )


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
