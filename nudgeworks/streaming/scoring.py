"""Streaming jobs that score requests and monitor request traffic and predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.times import time_bucket_start
from nudgeworks.operators import requests
from nudgeworks.operators.nudges import DECISION, with_decision, with_nudges
from nudgeworks.schemas import CLUSTER, PROBABILITY
from nudgeworks.session import cached
from nudgeworks.sources.incremental import AppendOnlyTable
from nudgeworks.sources.models import SavedModel
from nudgeworks.streaming.base import (
    StreamJob,
    RunningTotalsJob,
    count_deliveries,
    deduplicate_stream,
)

_SECONDS_PER_HOUR = 3600


class RequestScoring(StreamJob):
    """Scores each accepted request once, even if redelivered, and quarantines rejected requests.

    The output is append-only, so restarting with another model leaves earlier results unchanged.
    """

    reads = [schemas.SCORE_REQUESTS]

    def __init__(self, spark: SparkSession, folder: str, model: SavedModel):
        super().__init__(spark, folder)
        self._model = model
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.table = AppendOnlyTable(spark, f"{folder}/answers")

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        typed_df = requests.null_out_accepted_bodies(
            requests.with_typed_inputs(deliveries)
        )
        return deduplicate_stream(typed_df).withColumn(
            "bad_fields", requests.bad_fields()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = F.lit(self._model.run_id).alias("run_id")
        with cached(batch_df):
            self.quarantine.commit(requests.rejected_requests(batch_df), batch_id)
            scored_df = with_decision(
                requests.accepted_requests(batch_df), self._model.ensemble
            )
            self.table.commit(
                scored_df.select("request_id", run_id, *DECISION), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.rows()


class RequestHealth(RunningTotalsJob):
    """Counts deliveries, distinct requests and rejections for each clock hour."""

    reads = [schemas.SCORE_REQUESTS]
    keys = ["hour_start"]
    # Hourly delivery counts are cumulative in state (max); request counts are increments (sum).
    totals = {"deliveries": F.max, "requests": F.sum, "rejected": F.sum}

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        # Count each delivery under its request key, and under a null key for the hourly total.
        request_key = F.explode(
            F.array(F.struct("request_id", "accepted"), F.lit(None))
        )
        hour_start = time_bucket_start(F.col("received_at"), _SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        typed_df = requests.with_typed_inputs(deliveries)
        return count_deliveries(
            typed_df.select(hour_start, request_key.alias("request"))
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        is_new_request = F.col("is_new") & F.col("request").isNotNull()
        return batch_df.groupBy("hour_start").agg(
            F.max("deliveries").alias("deliveries"),
            F.count_if(is_new_request).alias("requests"),
            F.count_if(is_new_request & ~F.col("request.accepted")).alias("rejected"),
        )

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "rejection_rate", F.try_divide("rejected", "requests")
        )


class NudgeMix(RunningTotalsJob):
    """Counts the nudges served in one-hour windows that slide every 15 minutes."""

    reads = [schemas.PREDICTION_LOG]
    keys = ["window_start", "prescriptive_nudge"]
    totals = {"predictions": F.sum, "probability_sum": F.sum}

    def prepare(self, prediction_log: DataFrame) -> DataFrame:
        scored_df = prediction_log.filter(F.col(PROBABILITY).isNotNull())
        return deduplicate_stream(
            scored_df.select("prediction_id", "served_at", CLUSTER, PROBABILITY)
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        window = F.window("served_at", "60 minutes", "15 minutes")
        return (
            with_nudges(batch_df)
            .groupBy(window["start"].alias("window_start"), "prescriptive_nudge")
            .agg(
                F.count("*").alias("predictions"),
                F.sum(PROBABILITY).alias("probability_sum"),
            )
        )

    def derive(self, totals_df: DataFrame) -> DataFrame:
        count = F.col("predictions")
        return totals_df.withColumns(
            {
                "mean_probability": F.col("probability_sum") / count,
                "window_share": count
                / F.sum(count).over(Window.partitionBy("window_start")),
            }
        )

    def result(self) -> DataFrame:
        return super().result().drop("probability_sum")
