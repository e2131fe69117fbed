"""Feature correlations and data drift relative to the training data."""

from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.functions.numbers import sql_double
from nudgeworks.operators.joins import skew_left_join
from nudgeworks.operators.ranking import order_statistics, value_ranks
from nudgeworks.operators.scaling import fit_scaling
from nudgeworks.operators.shapes import (
    aggregate_to_rows,
    as_doubles,
    create_small_dataframe,
)
from nudgeworks.schemas import FEATURES, MODEL_INPUTS
from nudgeworks.session import materialize

# Broadcast a feature's rank lookup if it has at most this many distinct values (about 20 MB).
MAX_BROADCAST_VALUES = 250_000
_METHODS = ["pearson", "spearman"]

# Added to every bin's count, so that an empty bin has a finite logarithm.
_SMOOTHING = 0.5


def feature_correlations(
    sessions: DataFrame, max_broadcast_values: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Compute exact Pearson and Spearman correlations for every pair of features."""
    scaling = fit_scaling(sessions, FEATURES)
    # Tied values share their mean rank, here centred on 0 and scaled to a width of 1.
    centred_rank = (F.col("before") + F.col("count") / 2) / F.col("total") - 0.5
    ranks = materialize(
        value_ranks(sessions, FEATURES).withColumn("rank", centred_rank)
    )
    distinct_counts = dict(ranks.groupBy("feature").count().collect())

    ranked = sessions.select(*as_doubles(FEATURES))
    for name in FEATURES:
        lookup = ranks.filter(F.col("feature") == name).selectExpr(
            f"value AS {name}", f"rank AS spearman_{name}", "count"
        )
        if distinct_counts.get(name, 0) <= max_broadcast_values:
            ranked = ranked.join(F.broadcast(lookup.drop("count")), name)
        else:
            ranked = skew_left_join(
                ranked, lookup, [name], weight="count", spread=FEATURES
            )
    centred = ranked.withColumns(
        {f"pearson_{n}": scaling[n].z_column(n) for n in FEATURES}
    )

    def build_cosine_sql(x: str, y: str) -> str:
        return f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"

    def build_correlation_exprs(a: str, b: str) -> dict[str, str]:
        name_exprs = {"feature_a": f"'{a}'", "feature_b": f"'{b}'"}
        return name_exprs | {
            method: build_cosine_sql(f"{method}_{a}", f"{method}_{b}")
            for method in _METHODS
        }

    correlations = aggregate_to_rows(
        centred.groupBy(),
        starmap(build_correlation_exprs, combinations(sorted(FEATURES), 2)),
    )
    return correlations.withColumns(
        {m: F.expr(f"if(abs({m}) > 1, sign({m}), {m})") for m in _METHODS}
    )


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index in `current` on exact `baseline` deciles."""
    bin_edges = order_statistics(
        baseline,
        FEATURES,
        lambda n: [F.floor(decile * (n - 1) / 10) for decile in range(1, 10)],
    )

    def assign_bin(name: str) -> Column:
        bin_sql = " + ".join(
            f"int(double({name}) > {sql_double(edge)})" for edge in bin_edges[name]
        )
        return F.expr(
            f"struct('{name}' AS feature, {bin_sql or 0} AS bin, double({name}) AS value)"
        )

    combined = baseline.select(*FEATURES, F.lit("old").alias("age")).union(
        current.select(*FEATURES, F.lit("new"))
    )
    all_bins = create_small_dataframe(
        baseline.sparkSession,
        (
            {"feature": name, "bin": n}
            for name in FEATURES
            for n in range(len(bin_edges[name]) + 1)
        ),
        schemas.build_schema(feature=schemas.STRING, bin=schemas.INT),
    )
    period_values = {
        period: F.when(F.col("age") == period, F.col("value"))
        for period in ("old", "new")
    }
    bin_stats = (
        combined.select("age", F.inline(F.array(*map(assign_bin, FEATURES))))
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("feature", "bin")
        .agg(
            *(
                F.count(value).alias(f"{period}_rows")
                for period, value in period_values.items()
            ),
            *(
                F.sum(value).alias(f"{period}_sum")
                for period, value in period_values.items()
            ),
        )
    )
    feature_window = Window.partitionBy("feature")
    smoothed_counts = {
        period: F.col(f"{period}_rows") + _SMOOTHING for period in period_values
    }
    proportions = bin_stats.withColumns(
        {
            period: n / F.sum(n).over(feature_window)
            for period, n in smoothed_counts.items()
        }
    )
    return proportions.groupBy("feature").agg(
        F.count("*").cast("int").alias("bins"),
        F.sum((F.col("new") - F.col("old")) * F.ln(F.col("new") / F.col("old"))).alias(
            "psi"
        ),
        *(
            F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_rows")).alias(f"{p}_mean")
            for p in period_values
        ),
    )


def request_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean shift and out-of-range count of requests per day and model input.

    Both are relative to `training`; the shift is measured in training standard deviations.
    """
    scaling = fit_scaling(training, MODEL_INPUTS)

    def build_drift_exprs(name: str) -> dict[str, str]:
        stats = scaling[name]
        out_of_range = (
            f"{name} NOT BETWEEN {sql_double(stats.low)} AND {sql_double(stats.high)}"
        )
        mean_diff = f"avg({name}) - {sql_double(stats.mean)}"
        return {
            "feature": f"'{name}'",
            "requests": "count(*)",
            "mean_value": f"avg({name})",
            "mean_shift": f"try_divide({mean_diff}, {sql_double(stats.deviation)})",
            "out_of_range": f"count_if({out_of_range})" if stats.rows else "0L",
        }

    requests_by_day = requests.groupBy(
        F.col("received_at").cast("date").alias("request_date")
    )
    return aggregate_to_rows(requests_by_day, map(build_drift_exprs, MODEL_INPUTS))
