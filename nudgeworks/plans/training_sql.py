"""DuckDB SQL equivalents of the `plans.training` results that do not depend on a seed or fit."""

from nudgeworks.plans.scoring_sql import INPUT_LIST
from nudgeworks.schemas import CLUSTER, MODEL_INPUTS

_INPUTS = ", ".join(
    [*(f"{name}::DOUBLE AS {name}" for name in MODEL_INPUTS[:-1]), CLUSTER]
)


def _labelled_sessions_sql(sessions_table: str) -> str:
    return f"""(
        SELECT *, (session_depth >= depth_threshold)::INT AS is_purchased FROM (
            SELECT *, (
                SELECT list_sort(list(session_depth))[
                    floor(0.85::DOUBLE * (count(*) - 1) + 0.5)::BIGINT + 1]
                FROM {sessions_table}) AS depth_threshold
            FROM {sessions_table}))"""


SELECT_MODEL_INPUTS = f"SELECT user_session, {_INPUTS} FROM training_sessions"

DEPTH_THRESHOLD = f"""
SELECT depth_threshold, count(*) AS sessions, sum(is_purchased)::BIGINT AS positives
FROM {_labelled_sessions_sql("training_sessions")} GROUP BY depth_threshold"""

ENGAGEMENT_LABEL = f"""
SELECT user_session, depth_threshold, is_purchased, {_INPUTS}
FROM {_labelled_sessions_sql("training_sessions")}"""

LABEL_AGREEMENT = f"""
WITH visits AS (
    SELECT count(*) FILTER (event_type = 'view') AS session_depth,
        count(*) FILTER (event_type = 'purchase') > 0 AS has_purchase
    FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT is_purchased, has_purchase, count(*) AS sessions,
    count(*) / (SELECT count(*) FROM visits) AS session_share, avg(session_depth) AS mean_depth
FROM {_labelled_sessions_sql("visits")} GROUP BY is_purchased, has_purchase"""

MODEL_REGISTRY = f"""
WITH RECURSIVE runs AS (
    SELECT run_id, base_margin, coalesce('depth_' || max_depth, 'default') AS name,
        row_number() OVER (PARTITION BY max_depth ORDER BY started_at, run_id)::INT AS version,
        run_status = 'FINISHED' AND run_id IN (SELECT run_id FROM model_trees) AS loadable
    FROM model_runs),
steps AS (
    SELECT run_id, tree_no, generate_subscripts(nodes, 1) - 1 AS place,
        unnest(nodes, recursive := true)
    FROM model_trees JOIN runs USING (run_id) WHERE loadable),
walk AS (
    SELECT user_session, is_purchased AS y, {INPUT_LIST} AS inputs, run_id, tree_no, place
    FROM {_labelled_sessions_sql("training_sessions")} JOIN steps ON place = 0
    UNION ALL
    SELECT user_session, y, inputs, run_id, tree_no,
        if(inputs[list_position({MODEL_INPUTS}, feature)] < threshold, below, above)
    FROM walk JOIN steps USING (run_id, tree_no, place) WHERE feature IS NOT NULL),
scored AS (
    SELECT run_id, y, 1 / (1 + exp(-base_margin - sum(leaf ORDER BY tree_no))) AS p
    FROM walk JOIN steps USING (run_id, tree_no, place) JOIN runs USING (run_id)
    WHERE feature IS NULL GROUP BY user_session, y, run_id, base_margin),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY p)
        + (count(*) OVER (PARTITION BY run_id, p) - 1) / 2 AS place
    FROM scored),
measured AS (
    SELECT run_id,
        (sum(y * place) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
        coalesce(avg(y) FILTER (p > 0.5), 0) AS precision,
        coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall,
        avg(((p > 0.5) = (y = 1))::INT) AS accuracy
    FROM ranked GROUP BY run_id)
SELECT run_id, name AS experiment_name, version, loadable,
    version IS NOT DISTINCT FROM max(version) FILTER (loadable) OVER (PARTITION BY name)
        AS is_served,
    measured.* EXCLUDE (run_id)
FROM runs LEFT JOIN measured USING (run_id)"""
