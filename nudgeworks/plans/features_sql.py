"""DuckDB SQL equivalents of `plans.features`, run against views named after the input tables."""

from nudgeworks.plans.ingest_sql import CONVERTED_EVENTS, parsed_events_sql


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
        WHEN {denominator} = 0 THEN if({numerator} = 0, 0, sign({numerator}) * 'infinity'::DOUBLE) END"""


_VIEWS = "count(*) FILTER (event_type = 'view')"
_CARTS = "count(*) FILTER (event_type = 'cart')"
_REMOVES = "count(*) FILTER (event_type = 'remove_from_cart')"
_PURCHASES = "count(*) FILTER (event_type = 'purchase')"
_AVG_PURCHASE_PRICE_EXPR = "avg(price) FILTER (event_type = 'purchase')"
_IS_WEEKEND = "isodow(session_start) >= 6 AS is_weekend"
_TIME_OF_DAY = """CASE WHEN hour(session_start) <= 6 THEN 'late-night'
    WHEN hour(session_start) <= 17 THEN 'working-hours' ELSE 'evening' END AS time_of_day"""
_RELATIVE_PRICE_ANCHOR_EXPR = _ratio_sql("session_avg_price", "hist_avg_purchase_price")

_FEATURE_COLUMNS = f"""user_session, user_id, session_depth,
    coalesce(session_avg_hesitation_time, 0) AS session_avg_hesitation_time,
    coalesce(return_visit_frequency, 1) AS return_visit_frequency,
    coalesce(hist_avg_purchase_price, 0) AS hist_avg_purchase_price,
    coalesce(cart_churn_rate, 0) AS cart_churn_rate,
    coalesce(max_cat_view_count / session_depth, 0) AS category_focus_ratio,
    coalesce({_RELATIVE_PRICE_ANCHOR_EXPR}, 0) AS relative_price_anchor, {_IS_WEEKEND}, {_TIME_OF_DAY}"""


def build_feature_ctes(events: str = parsed_events_sql()) -> str:
    """Build a WITH clause with one CTE per step from parsed events to the feature table."""
    return f"""WITH log AS {events},
users AS (
    SELECT user_id, count(DISTINCT [event_time::DATE]) AS return_visit_frequency,
        {_CARTS} AS total_carts, {_REMOVES} AS total_removes,
        {_ratio_sql(_REMOVES, _CARTS)} AS cart_churn_rate, {_AVG_PURCHASE_PRICE_EXPR} AS hist_avg_purchase_price
    FROM log GROUP BY user_id),
sessions AS (
    SELECT user_session,
        first(log.user_id ORDER BY event_time NULLS LAST, log.user_id NULLS LAST) AS user_id,
        count(DISTINCT log.user_id) AS user_count, {_VIEWS} AS session_depth,
        min(event_time) AS session_start, avg(price) AS session_avg_price
    FROM log GROUP BY user_session),
products AS (
    SELECT user_session, product_id,
        min(event_time) FILTER (event_type = 'view') AS first_view_time,
        min(event_time) FILTER (event_type <> 'view') AS first_action_time,
        date_diff('second', first_view_time, first_action_time) AS hesitation_time
    FROM log WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY user_session, product_id),
hesitations AS (
    SELECT user_session, avg(hesitation_time) AS session_avg_hesitation_time
    FROM products GROUP BY ALL),
categories AS (
    SELECT user_session, category_code, count(*) AS cat_view_count
    FROM log WHERE event_type = 'view' GROUP BY ALL),
top_categories AS (
    SELECT user_session, max(cat_view_count) AS max_cat_view_count FROM categories GROUP BY ALL),
signals AS (
    SELECT * EXCLUDE (user_count) FROM sessions
    LEFT JOIN hesitations USING (user_session) LEFT JOIN top_categories USING (user_session)),
joined AS (SELECT * FROM signals LEFT JOIN users USING (user_id)),
features AS (SELECT {_FEATURE_COLUMNS} FROM joined)"""


_FEATURE_CTES = build_feature_ctes()

SESSION_FEATURES = f"{_FEATURE_CTES} SELECT * FROM features"

CSV_TO_SESSION_FEATURES = (
    f"{build_feature_ctes(parsed_events_sql(CONVERTED_EVENTS))} SELECT * FROM features"
)

SESSION_FEATURES_UPSERT = f"""{_FEATURE_CTES}
SELECT *, greatest(
    (SELECT max(load_date) FROM log WHERE log.user_session IS NOT DISTINCT FROM f.user_session),
    (SELECT max(load_date) FROM log WHERE log.user_id = f.user_id)) AS last_load_date
FROM features f"""

USER_PROFILE = f"{_FEATURE_CTES} SELECT * FROM users"

RETURN_VISIT_FREQUENCY = (
    f"{_FEATURE_CTES} SELECT user_id, return_visit_frequency FROM users"
)

CART_CHURN_RATE = f"{_FEATURE_CTES} SELECT user_id, cart_churn_rate FROM users"

AVG_PURCHASE_PRICE = (
    f"{_FEATURE_CTES} SELECT user_id, hist_avg_purchase_price FROM users"
)

SESSION_STATS = f"{_FEATURE_CTES} SELECT * FROM sessions"

WEEKEND_FLAG = (
    f"{_FEATURE_CTES} SELECT user_session, session_start, {_IS_WEEKEND} FROM sessions"
)

TIME_OF_DAY = (
    f"{_FEATURE_CTES} SELECT user_session, session_start, {_TIME_OF_DAY} FROM sessions"
)

PRODUCT_HESITATION = f"{_FEATURE_CTES} SELECT * FROM products"

SESSION_HESITATION = f"{_FEATURE_CTES} SELECT * FROM hesitations"

SESSION_CATEGORY_VIEWS = f"""{_FEATURE_CTES}
SELECT *, cat_view_count / sum(cat_view_count) OVER w AS view_share,
    cat_view_count = max(cat_view_count) OVER w AS is_top
FROM categories WINDOW w AS (PARTITION BY user_session)"""

TOP_CATEGORY_VIEWS = f"{_FEATURE_CTES} SELECT * FROM top_categories"

JOIN_SESSION_SIGNALS = f"{_FEATURE_CTES} SELECT * FROM signals"

JOIN_USER_PROFILE = f"""{_FEATURE_CTES}
SELECT user_session, user_id, session_avg_price, return_visit_frequency, hist_avg_purchase_price,
    cart_churn_rate
FROM joined"""

CATEGORY_FOCUS_RATIO = (
    f"{_FEATURE_CTES} SELECT user_session, category_focus_ratio FROM features"
)

RELATIVE_PRICE_ANCHOR = (
    f"{_FEATURE_CTES} SELECT user_session, relative_price_anchor FROM features"
)

FILL_FEATURE_DEFAULTS = f"""{_FEATURE_CTES}
SELECT * EXCLUDE (user_id, session_depth, is_weekend, time_of_day) FROM (
    SELECT {_FEATURE_COLUMNS}, concat_ws(',',
        if(session_avg_hesitation_time IS NULL, 'session_avg_hesitation_time', NULL),
        if(return_visit_frequency IS NULL, 'return_visit_frequency', NULL),
        if(hist_avg_purchase_price IS NULL, 'hist_avg_purchase_price', NULL),
        if(cart_churn_rate IS NULL, 'cart_churn_rate', NULL),
        if(max_cat_view_count IS NULL, 'category_focus_ratio', NULL),
        if({_RELATIVE_PRICE_ANCHOR_EXPR} IS NULL, 'relative_price_anchor', NULL)) AS defaulted
    FROM joined)"""

_TIMESTAMPED_EVENTS = (
    f"(SELECT * FROM {parsed_events_sql()} WHERE event_time IS NOT NULL)"
)

POINT_IN_TIME_USER_FEATURES = f"""{build_feature_ctes(_TIMESTAMPED_EVENTS)}
SELECT s.user_session, s.user_id, session_start,
    count(DISTINCT event_time::DATE) AS prior_visit_days, {_PURCHASES} AS prior_purchases,
    {_AVG_PURCHASE_PRICE_EXPR} AS prior_avg_purchase_price, {_ratio_sql(_REMOVES, _CARTS)} AS prior_cart_churn_rate
FROM sessions s LEFT JOIN log ON log.user_id = s.user_id AND event_time < session_start
WHERE s.user_session IS NOT NULL AND s.user_id IS NOT NULL
GROUP BY s.user_session, s.user_id, session_start"""

_UP_TO_FIRST_CART = f"""(
    SELECT *, min(event_time) FILTER (event_type = 'cart') OVER w AS cart_time,
        max(event_time) FILTER (event_type = 'purchase') OVER w AS last_purchase
    FROM {_TIMESTAMPED_EVENTS} WHERE user_session IS NOT NULL
    WINDOW w AS (PARTITION BY user_session) QUALIFY event_time <= cart_time)"""

CART_TIME_FEATURES = f"""{build_feature_ctes(_UP_TO_FIRST_CART)},
carts AS (
    SELECT * FROM signals
    JOIN (SELECT DISTINCT user_session, cart_time, last_purchase FROM log) USING (user_session)),
past AS (
    SELECT carts.user_session, count(DISTINCT event_time::DATE) AS return_visit_frequency,
        {_AVG_PURCHASE_PRICE_EXPR} AS hist_avg_purchase_price, {_ratio_sql(_REMOVES, _CARTS)} AS cart_churn_rate
    FROM carts JOIN {_TIMESTAMPED_EVENTS} e ON e.user_id = carts.user_id AND event_time <= cart_time
    GROUP BY carts.user_session)
SELECT {_FEATURE_COLUMNS}, cart_time, if(last_purchase > cart_time, 1, 0) AS purchased_later
FROM carts LEFT JOIN past USING (user_session)"""

CATEGORY_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
        OVER (PARTITION BY user_session, product_id, category_code) AS first_view
    FROM {_TIMESTAMPED_EVENTS} WHERE user_session IS NOT NULL AND product_id IS NOT NULL),
looks AS (
    SELECT category_code,
        min(event_time) FILTER (event_type = 'cart' AND event_time >= first_view) AS cart,
        max(event_time) FILTER (event_type = 'purchase') AS purchase,
        date_diff('second', first_view, min(event_time) FILTER (event_type IN ('cart', 'purchase')))
            AS hesitation
    FROM viewed WHERE first_view IS NOT NULL
    GROUP BY user_session, product_id, category_code, first_view)
SELECT category_code, count(*) AS looks, count(cart) AS carted,
    count(*) FILTER (purchase >= cart) AS purchased, median(hesitation) AS median_hesitation
FROM looks GROUP BY category_code"""

DAYPART_CONVERSION = f"""
WITH sessions AS (
    SELECT min(event_time) AS session_start, {_VIEWS} AS view_count, {_CARTS} AS carts,
        {_PURCHASES} AS purchases
    FROM {parsed_events_sql()} WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT {_IS_WEEKEND}, {_TIME_OF_DAY}, count(*) AS sessions,
    count(*) FILTER (purchases > 0) AS converted_sessions,
    count(*) FILTER (carts > 0 AND purchases = 0) AS abandoned_sessions,
    avg((purchases > 0)::INT) AS conversion_rate, avg(view_count) AS mean_depth
FROM sessions GROUP BY 1, 2"""
