"""A/B test analysis of nudges, based on the exposure log.

The unit of analysis is the assignment: one session in one arm of one experiment. Exposures are
aggregated to assignments first, then to a few counts per experiment, so the work per task does not
grow with experiment size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.functions.statistics import chi_square_p_value, yates_chi_square
from nudgeworks.schemas import CLUSTER

ALPHA = 0.05
ARMS = ["control", "treatment"]
ASSIGNMENT_KEYS = ["experiment_id", "arm", "user_session"]
COUNT_COLUMNS = [
    f"{arm}_{metric}" for arm in ARMS for metric in ("sessions", "conversions")
]

# Chi-square critical value at the 0.001 level. Larger values indicate a sample ratio mismatch.
SAMPLE_RATIO_MISMATCH_CHI2 = 10.828
_NEGLIGIBLE_CHI2 = 1e-12

# Current cluster-to-nudge mapping, using the nudge names from the experiments table.
CURRENT_NUDGES = {0: "reviews", 1: "timer", 2: "price_drop"}


def is_valid_exposure() -> Column:
    """Return whether an exposure has a non-null session and a valid arm."""
    return (
        F.col("user_session").isNotNull()
        & F.col("arm").isNotNull()
        & F.col("arm").isin(ARMS)
    )


def build_assignments(exposures: DataFrame) -> DataFrame:
    """Return one row per assignment with its entry time, initial cluster and conversion time."""
    cluster = F.col(CLUSTER)
    return (
        exposures.filter(is_valid_exposure())
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.min("exposed_at").alias("entered_at"),
            F.min(F.when(F.col("converted"), F.col("exposed_at"))).alias(
                "converted_at"
            ),
            F.min(F.struct("exposed_at", cluster.isNull(), cluster))[CLUSTER].alias(
                CLUSTER
            ),
        )
    )


def build_contingency_table(
    assignments: DataFrame, keys: Sequence[str] = ("experiment_id",)
) -> DataFrame:
    """Count each arm's sessions and conversions (`COUNT_COLUMNS`), grouped by `keys`."""
    time_cols = [
        _value_for_arm(arm, name)
        for arm in ARMS
        for name in ("entered_at", "converted_at")
    ]
    return assignments.groupBy(*keys).agg(
        *(F.count(c).alias(n) for n, c in zip(COUNT_COLUMNS, time_cols))
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add each arm's conversion rate and the rate difference (treatment minus control)."""
    rates = {
        f"{arm}_rate": F.try_divide(f"{arm}_conversions", f"{arm}_sessions")
        for arm in ARMS
    }
    difference = rates["treatment_rate"] - rates["control_rate"]
    return counts.withColumns({**rates, "rate_difference": difference})


def with_chi_square(counts: DataFrame) -> DataFrame:
    """Add `chi2` and `p_value`, both null if an arm is empty or all outcomes are the same."""
    cells = []
    for arm in ARMS:
        conversions = F.col(f"{arm}_conversions")
        cells += [conversions, F.col(f"{arm}_sessions") - conversions]
    with_chi2 = counts.withColumn("chi2", yates_chi_square(*cells))
    return with_chi2.withColumn("p_value", chi_square_p_value(F.col("chi2")))


def with_significance(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the chi-square test and a `significant` flag, which does not say which arm is better."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha lies strictly between 0 and 1, not at {alpha}")
    return with_chi_square(counts).withColumn("significant", F.col("p_value") < alpha)


def ab_test(exposures: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compute counts, conversion rates and the chi-square test for each experiment."""
    return with_significance(
        with_rates(build_contingency_table(build_assignments(exposures))), alpha
    )


def ab_test_by_segment(exposures: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test each cluster, with a Bonferroni correction over the experiment's testable clusters."""
    num_tests = F.count("p_value").over(Window.partitionBy("experiment_id"))
    return with_chi_square(_segment_effects(exposures)).withColumn(
        "significant", F.col("p_value") < F.try_divide(F.lit(alpha), num_tests)
    )


def ab_test_by_day(exposures: DataFrame) -> DataFrame:
    """Compute cumulative end-of-day counts and test results from first to last exposure date."""
    date = F.col("exposed_at").cast("date")
    date_aggs = {
        "entered_at": F.min(date),
        "converted_at": F.min(F.when(F.col("converted"), date)),
        "last_seen_at": F.max(date),
    }
    assignment_events = (
        exposures.filter(is_valid_exposure())
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(*(agg.alias(name) for name, agg in date_aggs.items()))
        .unpivot(["experiment_id", "arm"], list(date_aggs), "moment", "date")
        .filter(F.col("date").isNotNull())
        .withColumns(
            {name: F.when(F.col("moment") == name, F.col("date")) for name in date_aggs}
        )
    )
    date_window = Window.partitionBy("experiment_id").orderBy("date")
    gap_days = F.zeroifnull(F.datediff(F.lead("date").over(date_window), "date") - 1)
    totals = build_contingency_table(
        assignment_events, ["experiment_id", "date"]
    ).withColumns(
        {
            "quiet_days": gap_days,
            **{name: F.sum(name).over(date_window) for name in COUNT_COLUMNS},
        }
    )
    forward_filled = totals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "quiet_days"))
    )
    as_of = F.date_add("date", "later").alias("as_of_date")
    return with_chi_square(
        forward_filled.select("experiment_id", as_of, *COUNT_COLUMNS)
    )


def assignment_health(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Check each experiment for invalid rows, sessions in both arms and sample ratio mismatch."""
    arm_flags = {
        arm: F.bool_or(is_valid_exposure() & (F.col("arm") == arm)).alias(arm)
        for arm in ARMS
    }
    counts = (
        exposures.groupBy("experiment_id", "user_session")
        .agg(
            F.count_if(~is_valid_exposure()).alias("unusable_rows"), *arm_flags.values()
        )
        .groupBy("experiment_id")
        .agg(
            F.sum("unusable_rows").alias("unusable_rows"),
            *(F.count_if(arm).alias(f"{arm}_sessions") for arm in ARMS),
            F.count_if(F.col("control") & F.col("treatment")).alias("crossed_sessions"),
        )
    )
    planned_share = F.col("treatment_share")
    observed = F.col("treatment_sessions")
    expected = (F.col("control_sessions") + observed) * planned_share
    chi2 = F.try_divide(
        (observed - expected) * (observed - expected), expected * (1 - planned_share)
    )
    return (
        experiments.join(counts, "experiment_id", "left")
        .fillna(0, counts.columns)
        .select(
            *counts.columns,
            F.when(chi2 < _NEGLIGIBLE_CHI2, 0.0).otherwise(chi2).alias("split_chi2"),
            (chi2 > SAMPLE_RATIO_MISMATCH_CHI2).alias("lopsided"),
        )
    )


def nudge_mapping_review(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute uplift per nudge and segment, pooling experiments with Mantel-Haenszel weights."""
    control = F.col("control_sessions")
    treatment = F.col("treatment_sessions")
    weight = control.cast("double") * treatment / (control + treatment)
    # Round so that uplifts differing only by floating-point error are treated as ties.
    rank_window = Window.partitionBy(CLUSTER).orderBy(
        F.round("uplift", 12).desc(), "nudge"
    )
    current_nudge = F.coalesce(
        *(F.when(F.col(CLUSTER) == n, name) for n, name in CURRENT_NUDGES.items())
    )
    return (
        _segment_effects(exposures)
        .filter(F.col(CLUSTER).isin(*CURRENT_NUDGES) & (control > 0) & (treatment > 0))
        .join(experiments, "experiment_id")
        .groupBy(CLUSTER, "nudge")
        .agg(
            F.count("*").alias("experiment_count"),
            F.sum(control + treatment).alias("sessions"),
            (F.sum(weight * F.col("rate_difference")) / F.sum(weight)).alias("uplift"),
        )
        .withColumns(
            {
                "is_best": F.row_number().over(rank_window) == 1,
                "is_current": F.col("nudge") == current_nudge,
            }
        )
    )


def _segment_effects(exposures: DataFrame) -> DataFrame:
    counts = build_contingency_table(
        build_assignments(exposures), ["experiment_id", CLUSTER]
    )
    return with_rates(counts).drop("control_rate", "treatment_rate")


def _value_for_arm(arm: str, col_name: str) -> Column:
    return F.when(F.col("arm") == arm, F.col(col_name))
