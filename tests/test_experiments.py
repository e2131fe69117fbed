import math

import pytest

from nudgeworks import schemas
from nudgeworks.operators.attribution import (
    match_purchases,
    purchase_events,
    compute_nudge_roi,
)
from nudgeworks.operators.experiments import (
    COUNT_COLUMNS,
    ab_test,
    ab_test_by_day,
    ab_test_by_segment,
    assignment_health,
    nudge_mapping_review,
    with_rates,
    with_significance,
)
from nudgeworks.operators.shapes import create_small_dataframe
from tests.support import at, make_event, sorted_rows


def compute_significance(spark, counts, alpha=0.05):
    schema = schemas.build_schema(**dict.fromkeys(COUNT_COLUMNS, schemas.LONG))
    counts_df = create_small_dataframe(
        spark, [dict(zip(COUNT_COLUMNS, counts))], schema
    )
    return with_significance(with_rates(counts_df), alpha).first()


@pytest.mark.parametrize(
    "counts, chi2, significant",
    [
        ((1000, 100, 1000, 130), 4.131663, True),
        ((1000, 100, 1000, 150), 10.976, True),
        ((1000, 150, 1000, 100), 10.976, True),
        ((100, 10, 101, 10), 0.0, False),
        ((600, 0, 600, 600), 1196.003333, True),
        ((10**11, 10**10, 10**11, 10**10 + 10**5), 0.555542, False),
    ],
)
def test_yates_corrected_chi_square_and_p_value(spark, counts, chi2, significant):
    row = compute_significance(spark, counts)
    assert row.chi2 == pytest.approx(chi2, abs=1e-6)
    assert row.p_value == pytest.approx(
        math.erfc(math.sqrt(row.chi2 / 2)), rel=1e-10, abs=0
    )
    assert row.significant is significant


@pytest.mark.parametrize("counts", [(100, 0, 100, 0), (5, 5, 7, 7), (100, 10, 0, 0)])
def test_zero_marginal_total_returns_null_significance(spark, counts):
    row = compute_significance(spark, counts)
    assert (row.chi2, row.p_value, row.significant) == (None, None, None)


def test_negligible_p_value_is_zero(spark):
    assert compute_significance(spark, (700, 0, 700, 700)).p_value == 0.0


def test_underperforming_treatment_has_negative_rate_difference(spark):
    assert compute_significance(
        spark, (1000, 150, 1000, 100)
    ).rate_difference == pytest.approx(-0.05)


def test_alpha_sets_significance_threshold_and_is_validated(spark):
    assert (
        compute_significance(spark, (1000, 100, 1000, 130), alpha=0.01).significant
        is False
    )
    with pytest.raises(ValueError, match="alpha"):
        compute_significance(spark, (1, 1, 1, 0), alpha=5)


def test_attribution_window_has_microsecond_precision(table):
    times = [
        "09:29:59.999999",
        "09:30:00",
        "09:59:59.999999",
        "10:00:00",
        "10:00:00.000001",
    ]
    exposures = [
        dict(
            experiment_id=n,
            arm="control",
            user_session="s",
            exposed_at=at(f"2024-03-01 {t}"),
        )
        for n, t in enumerate(times)
    ]
    events_df = table(
        "shop_events", [make_event("2024-03-01 10:00:00", "purchase")] * 2
    )
    matches_df = match_purchases(
        table("exposures", exposures), purchase_events(events_df)
    )
    result = sorted_rows(matches_df.select("experiment_id", "purchases", "revenue"))
    assert result == [(1, 2, 20.0), (2, 2, 20.0), (3, 2, 20.0)]


def make_exposure(
    experiment_id,
    arm,
    session_id,
    converted=False,
    cluster=0,
    time="2024-03-01 10:00:00",
):
    values = experiment_id, arm, converted, session_id, cluster, at(time)
    return dict(zip(schemas.EXPOSURES.names, values))


def make_arm_exposures(experiment_id, arm, num_sessions, num_conversions=0):
    return [
        make_exposure(experiment_id, arm, f"{arm}{i}", i < num_conversions)
        for i in range(num_sessions)
    ]


def experiment(number, nudge="timer", cost=None):
    return {
        "experiment_id": number,
        "nudge": nudge,
        "treatment_share": 0.5,
        "nudge_cost": cost,
    }


def test_roi_requires_both_arms_and_nonzero_cost(table):
    two_arm_exposures = [
        row
        for n in (1, 5, 6)
        for row in make_arm_exposures(n, "control", 2)
        + make_arm_exposures(n, "treatment", 3)
    ]
    exposures = (
        two_arm_exposures
        + make_arm_exposures(2, "control", 1)
        + make_arm_exposures(3, "treatment", 1)
    )
    purchases = [
        make_event("2024-03-01 09:59:59", "purchase", "control0", price=1000.0),
        make_event("2024-03-01 10:00:00", "purchase", "control0", price=20.0),
        *[make_event("2024-03-09 10:00:00", "purchase", "treatment0", price=30.0)] * 2,
        make_event("2024-03-09 10:00:00", "purchase", "treatment1", price=None),
    ]
    experiments = [
        experiment(n, cost=cost)
        for n, cost in enumerate([2.0, 2.0, 2.0, 2.0, 0.0, None], 1)
    ]
    tables = map(
        table,
        ["exposures", "shop_events", "experiments"],
        [exposures, purchases, experiments],
    )
    assert sorted_rows(compute_nudge_roi(*tables)) == [
        (1, 2, 20.0, 3, 60.0, 30.0, 6.0, 4.0),
        (2, 1, 20.0, 0, 0.0, None, 0.0, None),
        (3, 0, 0.0, 1, 60.0, None, 2.0, None),
        (4, 0, 0.0, 0, 0.0, None, 0.0, None),
        (5, 2, 20.0, 3, 60.0, 30.0, 0.0, None),
        (6, 2, 20.0, 3, 60.0, 30.0, None, None),
    ]


def test_uplift_tie_break_selects_first_nudge(table):
    exposures = (
        make_arm_exposures(1, "control", 10)
        + make_arm_exposures(2, "control", 15)
        + make_arm_exposures(3, "treatment", 5, 5)
    )
    exposures += make_arm_exposures(1, "treatment", 10, 1) + make_arm_exposures(
        2, "treatment", 10, 1
    )
    experiments = [
        experiment(1, "generic"),
        experiment(2, "timer"),
        experiment(3, "reviews"),
    ]
    review_df = nudge_mapping_review(
        table("exposures", exposures), table("experiments", experiments)
    )
    assert sorted_rows(review_df) == [
        (0, "generic", 1, 20, pytest.approx(0.1), True, False),
        (0, "timer", 1, 25, pytest.approx(0.1), False, False),
    ]


def test_sessions_are_deduplicated_per_arm_and_empty_arm_has_null_rate(table):
    exposures = [
        make_exposure(1, "control", "s", converted)
        for converted in (None, False, True, True)
    ]
    exposures += [make_exposure(1, "control", "t"), make_exposure(1, "Treatment", "u")]
    result_df = ab_test(
        table("exposures", [*exposures, make_exposure(1, "treatment", None)])
    )
    assert sorted_rows(result_df) == [(1, 2, 1, 0, 0, 0.5, *[None] * 5)]


def test_session_is_assigned_to_cluster_of_first_exposure(table):
    exposures = [
        make_exposure(1, "control", "s", cluster=cluster) for cluster in (2, 1, None)
    ]
    exposures.append(make_exposure(1, "control", "s", True, 0, "2024-03-01 10:00:01"))
    result_df = ab_test_by_segment(table("exposures", exposures))
    assert sorted_rows(result_df) == [(1, 1, 1, 1, 0, 0, *[None] * 4)]


def test_daily_results_span_first_to_last_exposure_inclusive(table):
    exposures = [
        make_exposure(1, "control", "s", time="2024-02-28 23:59:59.999999"),
        make_exposure(1, "control", "s", True, time="2024-03-01 00:00:00"),
    ]
    daily_rows = [
        (str(row[1]), *row[2:])
        for row in sorted_rows(ab_test_by_day(table("exposures", exposures)))
    ]
    assert daily_rows == [
        ("2024-02-28", 1, 0, 0, 0, None, None),
        ("2024-02-29", 1, 0, 0, 0, None, None),
        ("2024-03-01", 1, 1, 0, 0, None, None),
    ]


def test_assignment_health_counts_crossovers_and_has_null_statistics_without_sessions(
    table,
):
    exposures = make_arm_exposures(1, "control", 19) + [
        make_exposure(1, "treatment", "control0")
    ]
    exposures += [make_exposure(2, "other", "s"), make_exposure(2, "control", None)]
    experiments_df = table("experiments", map(experiment, (1, 2, 3)))
    assert sorted_rows(
        assignment_health(table("exposures", exposures), experiments_df)
    ) == [
        (1, 0, 19, 1, 1, pytest.approx(16.2), True),
        (2, 2, 0, 0, 0, None, None),
        (3, 0, 0, 0, 0, None, None),
    ]
