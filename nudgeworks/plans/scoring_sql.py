"""DuckDB SQL equivalents of `plans.scoring`, run against views named after the input tables."""

from nudgeworks.plans.ingest_sql import is_decimal_sql
from nudgeworks.plans.segments_sql import (
    CLUSTER_NAMES,
    build_assignment_ctes,
    unpivot_features_sql,
    complete_rows_sql,
)
from nudgeworks.schemas import CLUSTER, MODEL_INPUTS


def nudge_sql(probability: str = "purchase_probability") -> str:
    """Build a CASE expression that selects a nudge from the row's probability and cluster."""
    return f"""CASE WHEN {probability} >= 0.5 THEN 'None (No Intervention Required)'
        WHEN {probability} IS NULL THEN NULL
        WHEN {CLUSTER} = 0 THEN 'Display Technical Review Comparison'
        WHEN {CLUSTER} = 1 THEN 'Deploy Scarcity Timer'
        WHEN {CLUSTER} = 2 THEN 'Trigger Price Drop Pop-up'
        ELSE 'Deploy Generic Intervention' END"""


DECISION_COLUMNS = f"""purchase_probability, purchase_probability < 0.5 AS predicted_abandonment,
    {nudge_sql()} AS prescriptive_nudge"""

INPUT_LIST = f"[{', '.join(f'{name}::DOUBLE' for name in MODEL_INPUTS)}]"


def tree_scores_sql(
    source: str, key: str, newer_runs: int = 0, inputs: str = INPUT_LIST
) -> str:
    """Build a subquery that scores each row by traversing every tree in the ensemble.

    The subquery returns (`key`, run_id, purchase_probability).
    """
    return f"""(
        WITH RECURSIVE run AS (
            SELECT * FROM model_runs WHERE run_status = 'FINISHED'
            ORDER BY started_at DESC, run_id DESC LIMIT 1 OFFSET {newer_runs}),
        steps AS (
            SELECT run_id, base_margin, tree_no, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, recursive := true)
            FROM model_trees JOIN run USING (run_id)),
        walk AS (
            SELECT {key}, {inputs} AS inputs, tree_no, place
            FROM {source} JOIN (SELECT tree_no, place FROM steps) ON place = 0
            UNION ALL
            SELECT {key}, inputs, tree_no,
                if(inputs[list_position({MODEL_INPUTS}, feature)] < threshold, below, above)
            FROM walk JOIN steps USING (tree_no, place) WHERE feature IS NOT NULL)
        SELECT {key}, run_id, 1 / (1 + exp(-base_margin - sum(leaf))) AS purchase_probability
        FROM walk JOIN steps USING (tree_no, place) WHERE feature IS NULL
        GROUP BY {key}, run_id, base_margin)"""


def session_decisions_sql(sessions: str, columns: str = "user_session") -> str:
    """Build a query for each session's canonical segment and the latest model's decision.

    `sessions` must contain only complete feature rows.
    """
    return f"""{build_assignment_ctes(sessions)},
segmented AS (
    SELECT s.*, canonical_cluster AS {CLUSTER}
    FROM {sessions} s JOIN nearest_0 USING (user_session) JOIN {CLUSTER_NAMES} USING ({CLUSTER}))
SELECT {columns}, {CLUSTER}, {DECISION_COLUMNS}
FROM segmented JOIN {tree_scores_sql("segmented", "user_session")} USING (user_session)"""


_DOUBLE_INPUT_COLUMNS = ", ".join(
    f"max(x) FILTER (name = '{name}') AS {name}" for name in MODEL_INPUTS[:-1]
)
_INVALID_FIELD_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in MODEL_INPUTS
)

VALIDATE_REQUESTS = f"""
WITH calls AS (SELECT DISTINCT * FROM score_requests),
members AS (
    SELECT request_id, m.key AS name, m.type, m.value ->> '$' AS text
    FROM calls, json_each(if(json_valid(body), body, NULL)) m
    QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1),
numbers AS (
    SELECT request_id, name, CASE WHEN type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
        WHEN {is_decimal_sql("text")} THEN try_cast(text AS DOUBLE) END AS x
    FROM members),
typed AS (
    SELECT request_id, {_DOUBLE_INPUT_COLUMNS},
        max(try_cast(x AS INT)) FILTER (name = '{CLUSTER}' AND x = floor(x)) AS {CLUSTER}
    FROM calls LEFT JOIN numbers USING (request_id) GROUP BY request_id)
SELECT *, concat_ws(',', {_INVALID_FIELD_NAMES}) = '' AS accepted, concat_ws(',', {_INVALID_FIELD_NAMES}) AS bad_fields
FROM typed"""

REQUEST_CTES = f"""WITH validated AS MATERIALIZED ({VALIDATE_REQUESTS}),
scorable AS (SELECT * FROM validated WHERE accepted)"""

PREDICT_PROPENSITY = f"""
SELECT user_session, purchase_probability, (purchase_probability > 0.5)::INT AS prediction
FROM {tree_scores_sql("training_sessions", "user_session")}"""

PRESCRIBE_NUDGES = f"""
SELECT DISTINCT prediction_id, purchase_probability < 0.5 AS predicted_abandonment,
    {nudge_sql()} AS prescriptive_nudge
FROM prediction_log WHERE purchase_probability IS NOT NULL"""

SCORE_REQUESTS_BATCH = f"""{REQUEST_CTES}
SELECT request_id, accepted, {DECISION_COLUMNS}
FROM validated LEFT JOIN {tree_scores_sql("scorable", "request_id")} USING (request_id)"""

SCORE_SESSIONS = session_decisions_sql(complete_rows_sql())

MODEL_COMPARISON = f"""{REQUEST_CTES}
SELECT {nudge_sql("o.purchase_probability")} AS old_nudge,
    {nudge_sql("n.purchase_probability")} AS new_nudge, count(*) AS requests,
    avg(o.purchase_probability) AS old_mean_probability,
    avg(n.purchase_probability) AS new_mean_probability
FROM scorable
JOIN {tree_scores_sql("scorable", "request_id", newer_runs=1)} o USING (request_id)
JOIN {tree_scores_sql("scorable", "request_id")} n USING (request_id)
GROUP BY 1, 2"""

_ABLATED_INPUTS = ", ".join(
    f"if(held = '{name}', baseline, {name})" for name in MODEL_INPUTS
)
INPUT_IMPORTANCE = f"""{REQUEST_CTES},
baselines AS (
    SELECT feature, list_sort(list(x))[(count(*) - 1) // 2 + 1] AS baseline
    FROM {unpivot_features_sql("scorable", MODEL_INPUTS)} GROUP BY feature),
trials AS (
    SELECT * RENAME (feature AS held)
    FROM (SELECT * FROM {unpivot_features_sql("scorable", MODEL_INPUTS)} JOIN baselines USING (feature)))
SELECT held AS feature, baseline,
    avg(abs(a.purchase_probability - b.purchase_probability)) AS mean_abs_change,
    count(*) FILTER ((a.purchase_probability < 0.5) <> (b.purchase_probability < 0.5))
        AS flipped_decisions
FROM {tree_scores_sql("scorable", "request_id")} a
JOIN {tree_scores_sql("trials", "request_id, held, baseline", inputs=f"[{_ABLATED_INPUTS}]")} b USING (request_id)
GROUP BY held, baseline"""
