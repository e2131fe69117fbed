"""DuckDB SQL equivalents of `plans.segments`, run against views named after the input tables."""

from nudgeworks.schemas import FEATURES, SESSION_FEATURES


def complete_rows_sql(source: str = "stored_features") -> str:
    """Build a subquery that selects feature rows with no null, NaN or infinite values."""
    not_null_checks = [f"{name} IS NOT NULL" for name in SESSION_FEATURES.names]
    finite_checks = [f"isfinite({name}::DOUBLE)" for name in FEATURES]
    return f"(SELECT * FROM {source} WHERE {' AND '.join(not_null_checks + finite_checks)})"


def unpivot_features_sql(source: str, columns: list[str] = FEATURES) -> str:
    """Build a subquery that unpivots `columns` into rows with name `feature` and value `x`."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT *, unnest({columns}) AS feature, unnest([{values}]) AS x FROM {source})"


def _standardize_sql(source: str, fit_source: str) -> str:
    return f"""(
        SELECT *, if(is_constant, 0, (x - mean) / deviation) AS z FROM {unpivot_features_sql(source)} JOIN (
            SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation,
                min(x) = max(x) AS is_constant
            FROM {unpivot_features_sql(fit_source)} GROUP BY feature) USING (feature))"""


def _nearest_centroid_sql(centroids: str) -> str:
    return f"""(
        SELECT user_session, psychographic_cluster, sqrt(sum((z - centre) ** 2)) AS distance
        FROM points JOIN {centroids} USING (feature) GROUP BY user_session, psychographic_cluster
        QUALIFY row_number() OVER (
            PARTITION BY user_session ORDER BY distance, psychographic_cluster) = 1)"""


def build_assignment_ctes(sessions: str = complete_rows_sql()) -> str:
    """Build a WITH clause whose `nearest_0` CTE maps sessions to the nearest training centroid."""
    return f"""WITH points AS MATERIALIZED {_standardize_sql(sessions, "training_sessions")},
centres_0 AS (
    SELECT psychographic_cluster, feature, avg(z) AS centre
    FROM {_standardize_sql("training_sessions", "training_sessions")} GROUP BY ALL),
nearest_0 AS {_nearest_centroid_sql("centres_0")}"""


def _build_kmeans_iteration_ctes(number: int) -> str:
    return f"""
centres_{number} AS MATERIALIZED (
    SELECT psychographic_cluster, feature, coalesce(moved, centre) AS centre
    FROM centres_{number - 1} LEFT JOIN (
        SELECT psychographic_cluster, feature, avg(z) AS moved
        FROM points JOIN nearest_{number - 1} USING (user_session) GROUP BY ALL
    ) USING (psychographic_cluster, feature)),
nearest_{number} AS MATERIALIZED {_nearest_centroid_sql(f"centres_{number}")}"""


CLUSTER_NAMES = """(
    WITH means AS (
        SELECT psychographic_cluster, avg(session_avg_hesitation_time) AS hesitation,
            row_number() OVER (ORDER BY avg(session_depth) DESC, psychographic_cluster) AS by_depth
        FROM training_sessions GROUP BY psychographic_cluster)
    SELECT psychographic_cluster,
        row_number() OVER (ORDER BY by_depth > 1, hesitation, psychographic_cluster)::INT - 1
            AS canonical_cluster,
        ['Researcher', 'Impulse Buyer', 'Bargain Hunter'][canonical_cluster + 1] AS archetype
    FROM means)"""

DROP_INCOMPLETE_ROWS = f"SELECT * FROM {complete_rows_sql()}"

FEATURE_SCREENING = f"""
WITH every AS {unpivot_features_sql("stored_features")}, kept AS {unpivot_features_sql(complete_rows_sql())}
SELECT name AS feature,
    (SELECT count(*) FROM every WHERE feature = name AND x IS NULL) AS null_rows,
    (SELECT count(*) FROM every WHERE feature = name AND NOT isfinite(x)) AS non_finite_rows,
    count(x) AS kept_rows, (SELECT count(*) FROM stored_features) - count(x) AS dropped_rows,
    min(x) AS min_value, max(x) AS max_value, min(x) = max(x) AS is_constant
FROM unnest({FEATURES}) AS names(name) LEFT JOIN kept ON feature = name GROUP BY name"""

_Z_COLUMNS = ", ".join(
    f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURES
)
STANDARDIZE_FEATURES = f"""
SELECT user_session, {_Z_COLUMNS} FROM {_standardize_sql(complete_rows_sql(), complete_rows_sql())}
GROUP BY user_session"""

_MEAN_COLUMNS = ", ".join(
    f"round(avg({name}::DOUBLE), 4) AS {name}" for name in FEATURES
)
SEGMENT_PROFILE = f"""
SELECT psychographic_cluster, count(*) AS sessions, {_MEAN_COLUMNS}
FROM training_sessions GROUP BY 1 ORDER BY 1"""

NAME_ARCHETYPES = f"""
SELECT user_session, psychographic_cluster, canonical_cluster, archetype
FROM training_sessions JOIN {CLUSTER_NAMES} USING (psychographic_cluster)"""

USER_ARCHETYPES = f"""
SELECT user_id, sum(n)::BIGINT AS sessions, count(*)::INT AS archetype_count,
    first(name ORDER BY n DESC, name) AS archetype, max(n) / sum(n) AS archetype_share
FROM (
    SELECT user_id, archetype AS name, count(*) AS n
    FROM training_sessions JOIN {CLUSTER_NAMES} USING (psychographic_cluster) GROUP BY ALL)
GROUP BY user_id"""

SEGMENT_ASSIGN = f"{build_assignment_ctes()} SELECT * FROM nearest_0"

SEGMENT_REFRESH = f"""{build_assignment_ctes()}, {",".join(map(_build_kmeans_iteration_ctes, range(1, 21)))}
SELECT user_session, nearest_0.psychographic_cluster AS old_cluster,
    nearest_20.psychographic_cluster AS new_cluster, nearest_20.distance
FROM nearest_0 JOIN nearest_20 USING (user_session)"""

# Computes silhouette scores from all pairwise distances, so it is only suitable for small tables.
SEGMENT_SILHOUETTE = f"""
WITH points AS (
    SELECT user_session, psychographic_cluster AS segment, list(z ORDER BY feature) AS place
    FROM {_standardize_sql("training_sessions", "training_sessions")} GROUP BY ALL),
to_segments AS (
    SELECT p.user_session, p.segment, q.segment AS other,
        avg(list_distance(p.place, q.place) ** 2) AS gap
    FROM points p LEFT JOIN points q ON p.user_session <> q.user_session GROUP BY ALL),
scores AS (
    SELECT segment, min(gap) FILTER (other = segment) AS a, min(gap) FILTER (other <> segment) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM to_segments GROUP BY user_session, segment)
SELECT segment AS psychographic_cluster, count(*) AS sessions, avg(silhouette) AS mean_silhouette,
    count(*) FILTER (silhouette < 0) AS misplaced_sessions
FROM scores GROUP BY segment"""
