"""Streaming jobs that evaluate running experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.operators import attribution, experiments
from nudgeworks.operators.attribution import EXPOSURE_KEYS, attribution_bucket
from nudgeworks.operators.experiments import ASSIGNMENT_KEYS, COUNT_COLUMNS
from nudgeworks.operators.joins import null_safe_semi_join
from nudgeworks.sources.incremental import UpsertTable, AppendOnlyTable
from nudgeworks.streaming.base import StreamJob, RunningTotalsJob, deduplicate_stream

_SESSION_SLOT_KEY = ["user_session", "slot"]


class LiveTests(RunningTotalsJob):
    """Maintains running counts and a chi-square test for each experiment."""

    reads = [schemas.EXPOSURES]
    keys = ["experiment_id"]
    totals = dict.fromkeys(COUNT_COLUMNS, F.sum)

    def __init__(
        self, spark: SparkSession, folder: str, alpha: float = experiments.ALPHA
    ):
        super().__init__(spark, folder)
        self._alpha = alpha

    def prepare(self, exposures: DataFrame) -> DataFrame:
        # Each assignment counts once toward its arm's sessions and at most once toward conversions.
        metrics = F.expr(
            "if(converted, array('sessions', 'conversions'), array('sessions'))"
        )
        valid_exposures = exposures.filter(experiments.is_valid_exposure())
        return deduplicate_stream(
            valid_exposures.select(*ASSIGNMENT_KEYS, F.explode(metrics).alias("count"))
        )

    def summarize(self, rows: DataFrame) -> DataFrame:
        target_col = F.concat_ws("_", "arm", "count")
        counts = (F.count_if(target_col == name).alias(name) for name in COUNT_COLUMNS)
        return rows.groupBy("experiment_id").agg(*counts)

    def derive(self, totals: DataFrame) -> DataFrame:
        return experiments.with_significance(totals, self._alpha)


class ExposurePurchases(StreamJob):
    """Attributes purchases to exposures in the preceding 30 minutes, regardless of arrival order.

    Both streams are appended to one table, keyed by session and 30-minute bucket. Each batch
    recomputes only the exposures in the affected buckets, even for an unbounded session.
    """

    reads = [schemas.EXPOSURES, schemas.EVENTS]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = AppendOnlyTable(
            spark, f"{folder}/seen", _aggregate_duplicates, lookups=[_SESSION_SLOT_KEY]
        )
        self.table = UpsertTable(spark, f"{folder}/matches", EXPOSURE_KEYS)

    def prepare(self, exposures: DataFrame, events: DataFrame) -> DataFrame:
        valid_exposures = exposures.filter(experiments.is_valid_exposure()).select(
            *EXPOSURE_KEYS
        )
        combined = valid_exposures.unionByName(
            attribution.purchase_events(events), allowMissingColumns=True
        )
        return combined.withColumn(
            "slot", attribution_bucket(F.coalesce("exposed_at", "event_time"))
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._seen.commit(_aggregate_duplicates(rows), batch_id)
        candidates = self._seen.near(self._slots_around_news(-1, 1), _SESSION_SLOT_KEY)
        exposures = candidates.filter("exposed_at IS NOT NULL")
        purchases = candidates.filter("event_time IS NOT NULL")
        if self.table.last_batch >= 0:
            # A purchase affects exposures in its own bucket and the previous one. Recomputing those
            # exposures requires the purchases in their own bucket and the next one.
            exposures = null_safe_semi_join(
                exposures, self._slots_around_news(-1, 0), _SESSION_SLOT_KEY
            )
            purchases = null_safe_semi_join(
                purchases, self._slots_around_news(-1, 1), _SESSION_SLOT_KEY
            )
        self.table.commit(attribution.match_purchases(exposures, purchases), batch_id)

    def result(self) -> DataFrame:
        return self.table.current()

    def _slots_around_news(self, start_offset: int, end_offset: int) -> DataFrame:
        bucket_range = F.sequence(
            F.col("slot") + start_offset, F.col("slot") + end_offset
        )
        return self._seen.latest_rows().select(
            "user_session", F.explode(bucket_range).alias("slot")
        )


def _aggregate_duplicates(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("purchases", "revenue"))
    return rows.groupBy(*EXPOSURE_KEYS, "event_time", "slot").agg(*sums)
