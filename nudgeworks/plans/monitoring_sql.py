"""DuckDB SQL equivalents of the exact queries in `plans.monitoring`, run against table views."""

from nudgeworks.plans.scoring_sql import REQUEST_CTES
from nudgeworks.plans.segments_sql import unpivot_features_sql, complete_rows_sql
from nudgeworks.schemas import FEATURES, MODEL_INPUTS

_OUTCOMES_CTE = """WITH outcomes AS (
    SELECT DISTINCT prediction_id, run_id, psychographic_cluster, purchase_probability AS p,
        is_purchased AS y
    FROM prediction_log WHERE purchase_probability IS NOT NULL AND is_purchased IS NOT NULL)"""

ROC_AUC = f"""{_OUTCOMES_CTE},
beaten AS (
    SELECT *, sum(1 - y) OVER (PARTITION BY run_id ORDER BY p)
        - sum(1 - y) OVER (PARTITION BY run_id, p) / 2 AS wins
    FROM outcomes)
SELECT run_id, sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives,
    sum(y * wins) / nullif(positives * negatives, 0) AS roc_auc
FROM beaten GROUP BY run_id"""

CLASSIFICATION_METRICS = f"""{_OUTCOMES_CTE}
SELECT run_id,
    if(grouping(psychographic_cluster) = 1, 'all', coalesce(psychographic_cluster::TEXT, 'unknown'))
        AS segment,
    count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND y = 1) AS fn, count(*) FILTER (p <= 0.5 AND y = 0) AS tn,
    coalesce(avg(y) FILTER (p > 0.5), 0) AS precision,
    coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall,
    avg(((p > 0.5)::INT = y)::INT) AS accuracy,
    avg(-ln(greatest(if(y = 1, p, 1 - p), 1e-15))) AS log_loss
FROM outcomes GROUP BY run_id, ROLLUP (psychographic_cluster)"""

THRESHOLD_SWEEP = f"""{_OUTCOMES_CTE},
trials AS (
    SELECT *, p < cutoff_percent / 100 AS is_nudged
    FROM (SELECT *, unnest(range(101))::INT AS cutoff_percent FROM outcomes))
SELECT run_id, cutoff_percent, count(*) FILTER (is_nudged) AS nudged,
    count(*) FILTER (is_nudged AND y = 1) AS nudged_buyers,
    coalesce(avg(y) FILTER (NOT is_nudged), 0) AS precision,
    coalesce(avg((NOT is_nudged)::INT) FILTER (y = 1), 0) AS recall
FROM trials GROUP BY run_id, cutoff_percent"""

CALIBRATION_REPORT = f"""{_OUTCOMES_CTE},
ranked AS (
    SELECT *, avg(y) OVER run AS overall,
        (1 + 10 * (rank() OVER (run ORDER BY p DESC) - 1) // count(*) OVER run)::INT AS decile
    FROM outcomes WINDOW run AS (PARTITION BY run_id))
SELECT run_id, decile, count(*) AS predictions, avg(p) AS mean_probability,
    avg(y) AS observed_rate, avg(y) / nullif(max(overall), 0) AS lift
FROM ranked GROUP BY run_id, decile"""

# The isotonic fit is the slope of the lower convex hull of cumulative positives vs. row count.
RECALIBRATE_SCORES = f"""{_OUTCOMES_CTE.replace("WITH", "WITH RECURSIVE")},
curve AS MATERIALIZED (
    SELECT run_id, p, sum(count(*)) OVER w::BIGINT AS seen, sum(sum(y)) OVER w::BIGINT AS hits
    FROM outcomes GROUP BY run_id, p WINDOW w AS (PARTITION BY run_id ORDER BY p)),
hull AS (
    SELECT DISTINCT run_id, -1::DOUBLE AS p, 0::BIGINT AS seen, 0::BIGINT AS hits,
        0::DOUBLE AS slope
    FROM curve
    UNION ALL
    SELECT run_id, c.p, c.seen, c.hits, (c.hits - hull.hits) / (c.seen - hull.seen) AS rise
    FROM hull JOIN curve c USING (run_id) WHERE c.seen > hull.seen
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY rise, c.seen DESC) = 1)
SELECT prediction_id, o.run_id, slope AS calibrated_probability
FROM outcomes o ASOF JOIN hull ON o.run_id = hull.run_id AND o.p <= hull.p"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS (
    SELECT user_session, feature, x, rank() OVER (PARTITION BY feature ORDER BY x)
        + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM {unpivot_features_sql("training_sessions")})
SELECT feature_a, feature_b, nullif(corr(a.x, b.x), 'nan') AS pearson,
    nullif(corr(a.place, b.place), 'nan') AS spearman
FROM unnest({FEATURES}) AS firsts(feature_a)
JOIN unnest({FEATURES}) AS seconds(feature_b) ON feature_a < feature_b
LEFT JOIN ranked a ON a.feature = feature_a
LEFT JOIN ranked b ON b.feature = feature_b AND a.user_session = b.user_session
GROUP BY feature_a, feature_b"""

FEATURE_DRIFT = f"""
WITH older AS {unpivot_features_sql("training_sessions")}, newer AS {unpivot_features_sql(complete_rows_sql())},
sorted AS (
    SELECT feature, list_sort(list(x)) AS xs
    FROM unnest({FEATURES}) AS names(feature) LEFT JOIN older USING (feature) GROUP BY feature),
edges AS (
    SELECT feature, unnest(list_distinct(
        [xs[d * (len(xs) - 1) // 10 + 1] FOR d IN range(1, 10)] || ['infinity'::DOUBLE])) AS high
    FROM sorted),
spans AS (
    SELECT *, lag(high, 1, '-infinity'::DOUBLE) OVER (PARTITION BY feature ORDER BY high) AS low
    FROM edges),
counted AS (
    SELECT feature,
        (SELECT count(*) FROM older WHERE feature = s.feature AND x > low AND x <= high) + 0.5 AS a,
        (SELECT count(*) FROM newer WHERE feature = s.feature AND x > low AND x <= high) + 0.5 AS b
    FROM spans s),
shares AS (
    SELECT feature, a / sum(a) OVER w AS a, b / sum(b) OVER w AS b
    FROM counted WINDOW w AS (PARTITION BY feature))
SELECT feature, count(*)::INT AS bins, sum((b - a) * ln(b / a)) AS psi,
    (SELECT avg(x) FROM older WHERE feature = s.feature) AS old_mean,
    (SELECT avg(x) FROM newer WHERE feature = s.feature) AS new_mean
FROM shares s GROUP BY feature"""

REQUEST_DRIFT = f"""{REQUEST_CTES},
seen AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high
    FROM {unpivot_features_sql("training_sessions", MODEL_INPUTS)} GROUP BY feature)
SELECT received_at::DATE AS request_date, feature, count(*) AS requests, avg(x) AS mean_value,
    if(low < high, (avg(x) - mean) / deviation, NULL) AS mean_shift,
    count(*) FILTER (x < low OR x > high) AS out_of_range
FROM {unpivot_features_sql("scorable", MODEL_INPUTS)}
JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
LEFT JOIN seen USING (feature)
GROUP BY request_date, feature, mean, deviation, low, high"""
