"""DuckDB reference queries for `plans.experiments`, run over views named after the tables."""

from nudgeworks.plans.ingest_sql import parsed_events_sql

VALID_EXPOSURES = """(
    SELECT * FROM exposures WHERE user_session IS NOT NULL AND arm IN ('control', 'treatment'))"""

_ASSIGNMENTS = f"""(
    SELECT experiment_id, arm, user_session, bool_or(converted) AS converted,
        min(exposed_at) AS entered_at,
        first(e.psychographic_cluster ORDER BY exposed_at, e.psychographic_cluster NULLS LAST)
            AS psychographic_cluster
    FROM {VALID_EXPOSURES} e GROUP BY experiment_id, arm, user_session)"""

_COUNTS = """
    count(DISTINCT user_session) FILTER (arm = 'control') AS control_sessions,
    count(DISTINCT user_session) FILTER (arm = 'control' AND converted) AS control_conversions,
    count(DISTINCT user_session) FILTER (arm = 'treatment') AS treatment_sessions,
    count(DISTINCT user_session) FILTER (arm = 'treatment' AND converted) AS treatment_conversions
"""
_CONTROL_RATE = "control_conversions / nullif(control_sessions, 0)"
_TREATMENT_RATE = "treatment_conversions / nullif(treatment_sessions, 0)"


def _chi_square_sql(counts_sql: str) -> str:
    """Add chi2 and p_value, using a power series for chi2 < 8 and a continued fraction above."""
    return f"""(
        SELECT * EXCLUDE (a, b, c, d, tail), if(tail < 1e-300, 0, tail) AS p_value FROM (
            SELECT *, if(chi2 < 8,
                1 - sqrt(2 * chi2 / pi()) * exp(-chi2 / 2) * list_reduce(
                    range(80, 0, -1)::DOUBLE[], lambda t, k: 1 + t * chi2 / (2 * k + 1), 1::DOUBLE),
                sqrt(2 / pi()) * exp(-chi2 / 2) / list_reduce(
                    range(200, 0, -1)::DOUBLE[], lambda t, k: sqrt(chi2) + k / t, 1::DOUBLE)
            ) AS tail FROM (
                SELECT *, control_conversions::DOUBLE AS a, control_sessions - a AS b,
                    treatment_conversions::DOUBLE AS c, treatment_sessions - c AS d,
                    (a + b + c + d) * greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0) ** 2
                        / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi2
                FROM ({counts_sql}))))"""


AB_CONTINGENCY = f"""
SELECT experiment_id, {_COUNTS}, {_CONTROL_RATE} AS control_rate,
    {_TREATMENT_RATE} AS treatment_rate, treatment_rate - control_rate AS rate_difference
FROM {VALID_EXPOSURES} GROUP BY experiment_id"""

AB_TEST = (
    f"SELECT *, p_value < 0.05 AS significant FROM {_chi_square_sql(AB_CONTINGENCY)}"
)

_SEGMENT_COUNTS = f"""
SELECT experiment_id, psychographic_cluster, {_COUNTS},
    {_TREATMENT_RATE} - {_CONTROL_RATE} AS rate_difference
FROM {_ASSIGNMENTS} GROUP BY experiment_id, psychographic_cluster"""

AB_TEST_BY_SEGMENT = f"""
SELECT *, p_value < 0.05::DOUBLE / nullif(count(p_value) OVER (PARTITION BY experiment_id), 0)
    AS significant
FROM {_chi_square_sql(_SEGMENT_COUNTS)}"""

_DAILY_COUNTS = f"""
SELECT experiment_id, as_of_date, {_COUNTS} FROM {VALID_EXPOSURES} JOIN (
    SELECT experiment_id, unnest(generate_series(
        min(exposed_at::DATE), max(exposed_at::DATE), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM {VALID_EXPOSURES} GROUP BY experiment_id) USING (experiment_id)
WHERE exposed_at::DATE <= as_of_date GROUP BY experiment_id, as_of_date"""

AB_TEST_BY_DAY = f"SELECT * FROM {_chi_square_sql(_DAILY_COUNTS)}"

AB_RETURN_ON_NUDGES = f"""
WITH earned AS (
    SELECT experiment_id, arm, (
        SELECT sum(price) FROM {parsed_events_sql()} e
        WHERE event_type = 'purchase' AND e.user_session = a.user_session
            AND event_time >= entered_at) AS revenue
    FROM {_ASSIGNMENTS} a)
SELECT experiment_id,
    count(*) FILTER (arm = 'control') AS control_sessions,
    coalesce(sum(revenue) FILTER (arm = 'control'), 0) AS control_revenue,
    count(*) FILTER (arm = 'treatment') AS treatment_sessions,
    coalesce(sum(revenue) FILTER (arm = 'treatment'), 0) AS treatment_revenue,
    CASE WHEN control_sessions > 0 AND treatment_sessions > 0
        THEN treatment_revenue - treatment_sessions * control_revenue / control_sessions
    END AS extra_revenue,
    nudge_cost * treatment_sessions AS total_cost,
    (extra_revenue - total_cost) / nullif(total_cost, 0) AS roi
FROM experiments LEFT JOIN earned USING (experiment_id) GROUP BY experiment_id, nudge_cost"""

AB_ASSIGNMENT_HEALTH = """
WITH counts AS (
    SELECT experiment_id, treatment_share AS s,
        count(exposed_at) - count(user_session) FILTER (arm IN ('control', 'treatment'))
            AS unusable,
        count(DISTINCT user_session) FILTER (arm = 'control') AS c,
        count(DISTINCT user_session) FILTER (arm = 'treatment') AS t,
        count(DISTINCT user_session) FILTER (arm IN ('control', 'treatment')) AS either,
        (t - (c + t) * s) ** 2 / nullif((c + t) * s * (1 - s), 0) AS chi2
    FROM experiments LEFT JOIN exposures USING (experiment_id) GROUP BY experiment_id, s)
SELECT experiment_id, unusable AS unusable_rows, c AS control_sessions, t AS treatment_sessions,
    c + t - either AS crossed_sessions, if(chi2 < 1e-12, 0, chi2) AS split_chi2,
    chi2 > 10.828 AS lopsided
FROM counts"""

NUDGE_MAPPING_REVIEW = f"""
SELECT psychographic_cluster, nudge, count(*) AS experiment_count,
    sum(control_sessions + treatment_sessions)::BIGINT AS sessions,
    weighted_avg(rate_difference,
        control_sessions * treatment_sessions / (control_sessions + treatment_sessions)) AS uplift,
    row_number() OVER (PARTITION BY psychographic_cluster ORDER BY round(uplift, 12) DESC, nudge)
        = 1 AS is_best,
    nudge = ['reviews', 'timer', 'price_drop'][psychographic_cluster + 1] AS is_current
FROM ({_SEGMENT_COUNTS}) JOIN experiments USING (experiment_id)
WHERE psychographic_cluster IN (0, 1, 2) AND rate_difference IS NOT NULL
GROUP BY psychographic_cluster, nudge"""
