"""DuckDB SQL equivalents of `plans.ingest`, run against views named after the input tables."""

from nudgeworks.schemas import EVENTS

_COLUMNS = ", ".join(EVENTS.names)


def parsed_events_sql(source: str = "shop_events") -> str:
    """Build a subquery that selects events with `event_time` parsed as a timestamp."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(event_time,
                    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}( UTC)?')
                AND event_time NOT LIKE '0000%'
            THEN try_cast(left(event_time, 19) AS TIMESTAMP) END AS event_time)
        FROM {source})"""


def is_decimal_sql(expr: str) -> str:
    """Build a predicate that checks whether a string expression is a finite decimal number."""
    return f"""(regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), {expr} IS NULL))"""


def _is_integer_sql(expr: str) -> str:
    return f"""(regexp_full_match({expr}, '-?[0-9]+')
        AND (try_cast({expr} AS BIGINT) IS NOT NULL OR {expr} IS NULL))"""


_LINE_CTES = """
split AS (
    SELECT *, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS unmarked,
        CASE WHEN regexp_full_match(unmarked || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(unmarked || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] END AS fields
    FROM export_lines WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'),
lines AS (
    SELECT split.*, header.fields AS names
    FROM split JOIN split header USING (file_path) WHERE header.line_no = 1)"""

_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in EVENTS.names
)

_VALIDATION_CTES = f"""{_LINE_CTES},
named AS (SELECT *, {_FIELDS_BY_NAME} FROM lines WHERE line_no = 1 OR line_text <> ''),
checked AS (
    SELECT *, CASE
        WHEN list_sort(names) IS DISTINCT FROM {sorted(EVENTS.names)} THEN 'header'
        WHEN line_no = 1 THEN NULL
        WHEN len(fields) IS DISTINCT FROM 9 THEN 'fields'
        WHEN NOT {_is_integer_sql("product_id")} THEN 'product_id'
        WHEN NOT {_is_integer_sql("category_id")} THEN 'category_id'
        WHEN NOT {is_decimal_sql("price")} THEN 'price'
        WHEN NOT {_is_integer_sql("user_id")} THEN 'user_id' END AS reason
    FROM named),
records AS (
    SELECT file_path, event_time, event_type, try_cast(product_id AS BIGINT) AS product_id,
        category_code, try_cast(category_id AS BIGINT) AS category_id, brand,
        try_cast(price AS DOUBLE) AS price, try_cast(user_id AS BIGINT) AS user_id, user_session
    FROM checked WHERE line_no > 1 AND reason IS NULL)"""

CONVERTED_EVENTS = f"""(WITH {_VALIDATION_CTES}
SELECT {_COLUMNS} FROM records
WHERE file_path NOT IN (SELECT file_path FROM checked WHERE reason IS NOT NULL))"""

# The conversion report, excluding the free-text error column.
CONVERSION_OUTCOMES = f"""WITH {_VALIDATION_CTES}
SELECT file_path, count(reason) = 0 AS ok,
    if(ok, file_path[:-5] || '.parquet', NULL) AS output_name,
    if(ok, count(*) - 1, NULL) AS row_count
FROM checked GROUP BY file_path"""

CSV_SCAN = f"WITH {_VALIDATION_CTES} SELECT * FROM records"

CSV_QUARANTINE = f"""WITH {_VALIDATION_CTES}
SELECT file_path, line_no, reason, line_text FROM checked
WHERE reason <> 'header' OR (reason = 'header' AND line_no = 1)"""

CSV_SCHEMA_DRIFT = f"""WITH {_LINE_CTES},
cells AS (
    SELECT file_path, generate_subscripts(names, 1)::INT AS column_no,
        unnest(names) AS column_name, unnest(fields) AS field, line_no
    FROM lines WHERE len(fields) = len(names)),
typed AS (
    SELECT file_path, column_no, column_name, count(cell) AS value_count,
        CASE WHEN count(cell) = 0 THEN NULL
            WHEN bool_and({_is_integer_sql("cell")}) THEN 'bigint'
            WHEN bool_and({is_decimal_sql("cell")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
        CASE WHEN column_name IN ('product_id', 'category_id', 'user_id') THEN 'bigint'
            WHEN column_name = 'price' THEN 'double'
            WHEN column_name IN {tuple(EVENTS.names)} THEN 'string' END AS expected_type
    FROM (SELECT *, if(line_no > 1, field, NULL) AS cell FROM cells)
    GROUP BY file_path, column_no, column_name)
SELECT *, expected_type IS NULL OR coalesce(inferred_type <> expected_type, false) AS drifted
FROM typed"""

CSV_INGEST_STREAM = f"""WITH {_VALIDATION_CTES}
SELECT file_path, event_time::DATE AS event_date, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases, coalesce(sum(price), 0) AS price_total
FROM {parsed_events_sql("records")} GROUP BY ALL"""

PARQUET_SCAN = f"SELECT {_COLUMNS} FROM shop_events"

PARQUET_SINK = "SELECT * FROM stored_features"

PARSE_EVENT_TIME = f"SELECT * FROM {parsed_events_sql()}"

FILTER_EVENT_TYPES = (
    "SELECT * FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase')"
)

TYPED_EVENT_TABLE = f"""
SELECT event_time, event_time::DATE AS event_date, * EXCLUDE (event_time) FROM {parsed_events_sql()}"""

EVENT_QUALITY_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY load_date) AS copy_no
    FROM shop_events)
SELECT load_date, count(*) AS event_count,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) - count(event_time) AS bad_times,
    count(*) FILTER (event_time::DATE < load_date) AS late_rows,
    count(*) - count(*) FILTER (event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'))
        AS unknown_types,
    count(*) - count(user_session) AS missing_sessions,
    count(*) - count(user_id) AS missing_users,
    count(*) - count(*) FILTER (price > 0) AS bad_prices
FROM {parsed_events_sql("numbered")} GROUP BY load_date"""
