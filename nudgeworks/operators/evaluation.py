"""Evaluate predicted probabilities against known outcomes.

The operators take scored rows: a `purchase_probability` and a 0 or 1 in `is_purchased`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.functions.numbers import fraction_or_zero
from nudgeworks.operators.ranking import running_totals
from nudgeworks.schemas import CLUSTER, LABEL, PROBABILITY

# Class 1 is predicted above this probability.
DECISION_THRESHOLD = 0.5
# Keeps the log loss of a confident misclassification finite.
MIN_LIKELIHOOD = 1e-15


def get_scored_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the deduplicated predictions that have a non-null probability."""
    predictions = prediction_log.filter(F.col(PROBABILITY).isNotNull())
    # Duplicates match in every column. Including the only string column in the keys lets Spark
    # use hash aggregation instead of sort aggregation.
    return predictions.dropDuplicates(["prediction_id", "run_id"])


def get_labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the scored predictions that have a label."""
    return get_scored_predictions(prediction_log.filter(F.col(LABEL).isNotNull()))


def predicted_class() -> Column:
    """Return the predicted class, 0 or 1."""
    return (F.col(PROBABILITY) > DECISION_THRESHOLD).cast("int")


def classification_metrics() -> list[Column]:
    """Build aggregates for the confusion matrix, precision, recall, accuracy and log loss."""
    predicted = predicted_class() == 1
    actual = F.col(LABEL) == 1
    probability = F.col(PROBABILITY)
    tp = F.count_if(predicted & actual)
    fp = F.count_if(predicted & ~actual)
    fn = F.count_if(~predicted & actual)
    tn = F.count_if(~predicted & ~actual)
    likelihood = F.when(actual, probability).otherwise(1 - probability)
    metrics = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "precision": fraction_or_zero(tp, tp + fp),
        "recall": fraction_or_zero(tp, tp + fn),
        "accuracy": fraction_or_zero(tp + tn, F.count("*")),
        "log_loss": F.avg(-F.ln(F.greatest(likelihood, F.lit(MIN_LIKELIHOOD)))),
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def metrics_by_segment(scored: DataFrame) -> DataFrame:
    """Compute `classification_metrics` per run, for the segment 'all' and for each cluster."""
    segment = F.coalesce(F.col(CLUSTER).cast("string"), F.lit("unknown"))
    return (
        scored.withColumn("segment", F.explode(F.array(F.lit("all"), segment)))
        .groupBy("run_id", "segment")
        .agg(*classification_metrics())
    )


def score_histogram(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `rows` and `positives` per group and distinct probability."""
    return scored.groupBy(*group_cols, PROBABILITY).agg(
        F.count("*").alias("rows"), F.sum(LABEL).alias("positives")
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the class counts and exact ROC AUC per group; tied pairs count as half."""
    ranked = running_totals(
        score_histogram(scored, group_cols), group_cols, PROBABILITY, "rows"
    )
    return _auc_from_ranks(ranked, group_cols)


def binned_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = 4096
) -> DataFrame:
    """Approximate `roc_auc` without a global sort by treating scores in the same bin as tied."""
    binned = scored.withColumn(PROBABILITY, F.floor(F.col(PROBABILITY) * num_bins))
    score_window = Window.partitionBy(*group_cols).orderBy(PROBABILITY)
    rows_before = F.sum("rows").over(score_window) - F.col("rows")
    return _auc_from_ranks(
        score_histogram(binned, group_cols).withColumn("before", rows_before),
        group_cols,
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute nudge counts, precision and recall per run at each cut-off from 0 to 100 percent."""
    # Find the lowest cut-off that nudges each row. Multiplying by 100 may introduce a rounding
    # error, so compare the probability directly with the nearest cut-off.
    nearest_cutoff = F.floor(F.col(PROBABILITY) * 100 + 0.5)
    min_cutoff = F.when(
        F.col(PROBABILITY) < nearest_cutoff / 100, nearest_cutoff
    ).otherwise(nearest_cutoff + 1)
    histogram = scored.groupBy(
        "run_id", min_cutoff.cast("int").alias("cutoff_percent")
    ).agg(
        F.struct(F.count("*").alias("rows"), F.sum(LABEL).alias("buyers")).alias("step")
    )
    # The collected map has at most 102 entries per run.
    all_cutoffs = (
        histogram.groupBy("run_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("cutoff_percent", "step"))
            ).alias("steps"),
            F.sum("step.rows").alias("rows"),
            F.sum("step.buyers").alias("buyers"),
        )
        .withColumn("cutoff_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    cutoff_counts = F.try_element_at("steps", F.col("cutoff_percent"))
    cutoff_window = Window.partitionBy("run_id").orderBy("cutoff_percent")
    nudged, nudged_buyers = (
        F.sum(F.zeroifnull(cutoff_counts[n])).over(cutoff_window)
        for n in ("rows", "buyers")
    )
    true_positives = F.col("buyers") - nudged_buyers
    return all_cutoffs.select(
        "run_id",
        "cutoff_percent",
        nudged.alias("nudged"),
        nudged_buyers.alias("nudged_buyers"),
        fraction_or_zero(true_positives, F.col("rows") - nudged).alias("precision"),
        fraction_or_zero(true_positives, F.col("buyers")).alias("recall"),
    )


def _auc_from_ranks(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC via Mann-Whitney U from a histogram where `before` counts lower-scored rows."""
    # Twice the mean rank is an integer, and decimals keep its sum exact at any size.
    doubled_rank = (2 * F.col("before") + F.col("rows") + 1).cast("decimal(18,0)")
    doubled_rank_sum = F.sum(doubled_rank * F.col("positives"))
    positives = F.sum("positives")
    negatives = F.sum("rows") - positives
    doubled_u_statistic = doubled_rank_sum - positives.cast("decimal(18,0)") * (
        positives + 1
    )
    auc = F.try_divide(doubled_u_statistic.cast("double"), 2.0 * positives * negatives)
    return ranked.groupBy(*group_cols).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("roc_auc")
    )
