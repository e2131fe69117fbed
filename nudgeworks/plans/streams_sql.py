"""Batch DuckDB SQL equivalents of the final `plans.streams` results, run over table views."""

from nudgeworks.plans.experiments_sql import AB_TEST, VALID_EXPOSURES
from nudgeworks.plans.features_sql import CART_TIME_FEATURES, build_feature_ctes
from nudgeworks.plans.ingest_sql import parsed_events_sql
from nudgeworks.plans.scoring_sql import (
    DECISION_COLUMNS,
    REQUEST_CTES,
    nudge_sql,
    tree_scores_sql,
    session_decisions_sql,
)
from nudgeworks.plans.segments_sql import complete_rows_sql

USER_PROFILE_STREAM = f"""{build_feature_ctes()}
SELECT user_id, return_visit_frequency, cart_churn_rate, hist_avg_purchase_price, last_seen
FROM users
JOIN (SELECT user_id, max(event_time) AS last_seen FROM log GROUP BY 1) USING (user_id)"""

SESSION_SIGNALS_STREAM = f"""{build_feature_ctes()}
SELECT user_session, session_start, features.session_depth, session_avg_hesitation_time,
    category_focus_ratio
FROM features JOIN sessions USING (user_session)"""

CART_NUDGES_STREAM = session_decisions_sql(
    complete_rows_sql(f"({CART_TIME_FEATURES})"), "user_session, user_id, cart_time"
)

CART_ABANDONMENT_STREAM = f"""
WITH used AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart')
        OVER (PARTITION BY user_session, product_id) AS cart_time
    FROM {parsed_events_sql()} WHERE user_session IS NOT NULL AND product_id IS NOT NULL)
SELECT user_session, product_id, cart_time,
    count(*) FILTER (event_type = 'remove_from_cart') > 0 AS was_removed
FROM used
WHERE event_time BETWEEN cart_time AND cart_time + INTERVAL 30 MINUTE
    AND cart_time + INTERVAL 30 MINUTE < (SELECT max(event_time) FROM used)
GROUP BY user_session, product_id, cart_time HAVING count(*) FILTER (event_type = 'purchase') = 0"""

SCORE_REQUESTS_STREAM = f"""{REQUEST_CTES}
SELECT request_id, run_id, {DECISION_COLUMNS}
FROM scorable JOIN {tree_scores_sql("scorable", "request_id")} USING (request_id)"""

REQUEST_HEALTH_STREAM = f"""{REQUEST_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (NOT accepted) AS rejected,
    rejected / requests AS rejection_rate
FROM score_requests JOIN validated USING (request_id) GROUP BY hour_start"""

NUDGE_MIX_STREAM = f"""
WITH placed AS (
    SELECT purchase_probability, {nudge_sql()} AS prescriptive_nudge,
        time_bucket(INTERVAL 15 MINUTE, served_at) - unnest(range(4)) * INTERVAL 15 MINUTE
            AS window_start
    FROM (SELECT DISTINCT * FROM prediction_log WHERE purchase_probability IS NOT NULL))
SELECT window_start, prescriptive_nudge, count(*) AS predictions,
    avg(purchase_probability) AS mean_probability,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS window_share
FROM placed GROUP BY window_start, prescriptive_nudge"""

AB_TEST_STREAM = f"""
SELECT * EXCLUDE (control_rate, treatment_rate, rate_difference) FROM ({AB_TEST})"""

EXPOSURE_PURCHASES_STREAM = f"""
SELECT experiment_id, arm, user_session, exposed_at, count(*) AS purchases,
    coalesce(sum(price), 0) AS revenue, min(event_time) AS first_purchase_time
FROM (SELECT DISTINCT experiment_id, arm, user_session, exposed_at FROM {VALID_EXPOSURES})
JOIN {parsed_events_sql()} USING (user_session)
WHERE event_type = 'purchase' AND event_time BETWEEN exposed_at AND exposed_at + INTERVAL 30 MINUTE
GROUP BY experiment_id, arm, user_session, exposed_at"""
