"""DuckDB reference queries for ``behaviour``. Where SQL cannot express a result, the query returns its input data."""

from funnelmill.queries.shop_sql import (
    EVENT_ORDER_WINDOW,
    LOG_EVENTS_CTE,
    NUMBERED_EVENTS_CTE,
    FACT_EVENTS_CTE,
    latest,
    parse_timestamp_sql,
)

EVENT_TRANSITIONS = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE}
SELECT a.event AS from_event, b.event AS to_event, count(*) AS transitions,
       count(DISTINCT (a.user_id, a.session_id)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.event) AS probability,
       avg(date_diff('second', a.ts, b.ts)) AS mean_gap_seconds
FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.n + 1 = b.n
GROUP BY a.event, b.event"""

TOP_SESSION_PATHS = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE},
collapsed AS (SELECT * FROM numbered QUALIFY event IS DISTINCT FROM lag(event) OVER {EVENT_ORDER_WINDOW}),
paths AS (SELECT string_agg(event, ' > ' ORDER BY n) AS path FROM collapsed GROUP BY user_id, session_id)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path, count(*) AS sessions,
       count(*) / (SELECT count(*) FROM paths) AS share
FROM paths GROUP BY path QUALIFY path_rank <= 100"""

PATHS_BEFORE_CART = f"""
WITH {FACT_EVENTS_CTE},
lists AS (SELECT list(event ORDER BY ts, event) AS tokens FROM ev GROUP BY user_id, session_id),
carts AS (SELECT tokens, list_position(tokens, 'cart:add:item') AS n FROM lists WHERE n > 0)
SELECT if(n > 3, tokens[n - 3], NULL) AS before_3, if(n > 2, tokens[n - 2], NULL) AS before_2,
       if(n > 1, tokens[n - 1], NULL) AS before_1, count(*) AS sessions,
       count(*) FILTER (list_contains(tokens[n:], 'order:pay:done')) AS paid
FROM carts GROUP BY 1, 2, 3"""

EVENT_CATALOG = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE}
SELECT event, count(*) AS occurrences, count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT nullif(user_id, '')) AS users, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) FILTER (n = 1) AS entries, count(*) FILTER (n = size) AS exits, count(*) FILTER (size = 1) AS bounces
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, session_id) AS size FROM numbered) GROUP BY event"""

SESSION_SPANS = f"""
WITH {FACT_EVENTS_CTE}
SELECT user_id, min(ts)::DATE AS event_dt, max(ts)::DATE AS last_dt, count(*) AS size,
       date_diff('second', min(ts), max(ts)) AS duration
FROM ev GROUP BY user_id, session_id"""

DAILY_SESSION_METRICS = f"""
SELECT event_dt, count(*) AS sessions, count(DISTINCT nullif(user_id, '')) AS users, sum(size)::BIGINT AS event_count,
       count(*) FILTER (size = 1) AS bounces, count(*) FILTER (last_dt > event_dt) AS overnight,
       avg(duration) AS mean_seconds, list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds
FROM ({SESSION_SPANS}) GROUP BY event_dt"""

RESESSIONIZE_BY_GAP = f"""
WITH {FACT_EVENTS_CTE},
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS gap
    FROM ev WHERE user_id <> ''),
visits AS (SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM gaps)
SELECT user_id, visit_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(DISTINCT session_id) AS session_ids
FROM visits GROUP BY 1, 2"""

CONCURRENT_SESSIONS = f"""
WITH {latest("rollup_timed")},
spans AS (
    SELECT {parse_timestamp_sql("session_min_ts")} AS opens, {parse_timestamp_sql("session_max_ts")} AS closes
    FROM latest WHERE opens <= closes),
hours AS (SELECT date_trunc('hour', opens) AS hour_start, count(*) AS started FROM spans GROUP BY 1),
moments AS (SELECT opens AS moment FROM spans UNION SELECT hour_start FROM hours),
levels AS (SELECT moment, count(*) AS level FROM moments JOIN spans ON moment BETWEEN opens AND closes GROUP BY 1)
SELECT hour_start, started, max(level) AS peak_open, first(moment ORDER BY level DESC, moment) AS peak_at
FROM hours JOIN levels ON date_trunc('hour', moment) = hour_start GROUP BY 1, 2"""

ROBOT_SESSIONS = f"""
WITH {FACT_EVENTS_CTE},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, session_id ORDER BY epoch(ts)
                             RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS pace FROM ev)
SELECT user_id, session_id, count(*) AS event_count, max(pace) AS peak_per_minute,
       count(DISTINCT event) AS distinct_events, date_diff('second', min(ts), max(ts)) AS duration_seconds
FROM paced GROUP BY 1, 2 HAVING event_count >= 200 OR peak_per_minute >= 20"""

RETENTION_COHORTS = f"""
WITH {FACT_EVENTS_CTE},
weeks AS (
    SELECT *, date_trunc('week', ts)::DATE AS monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM ev WHERE user_id <> ''),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY 1)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'order:pay:done') AS paying_users,
       active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_USERS = f"""
WITH {FACT_EVENTS_CTE},
active AS (
    SELECT DISTINCT user_id, ts::DATE AS seen, min(ts::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM ev WHERE user_id <> '')
SELECT event_dt, count(DISTINCT user_id) FILTER (first_seen = event_dt) AS new_users,
       count(DISTINCT user_id) FILTER (seen = event_dt) AS users_1d,
       count(DISTINCT user_id) FILTER (event_dt - seen < 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT seen AS event_dt FROM active) JOIN active ON event_dt - seen BETWEEN 0 AND 27 GROUP BY 1"""

USER_DEVICES = f"WITH {LOG_EVENTS_CTE} SELECT DISTINCT user_id, f[24] AS device FROM ev WHERE user_id <> ''"

SESSION_TOKENS = f"""
WITH {FACT_EVENTS_CTE}
SELECT user_id, session_id, min(ts) AS start, list(event ORDER BY ts, event) AS tokens FROM ev GROUP BY 1, 2"""

SESSION_PAGES = f"""
WITH {LOG_EVENTS_CTE} SELECT list(f[9] ORDER BY ts, f[9]) AS pages FROM ev WHERE f[9] <> '' GROUP BY user_id, session_id"""

USER_JOURNEYS = f"""
WITH {LOG_EVENTS_CTE},
visits AS (
    SELECT user_id, session_id, min(ts) AS start, first(f[12] ORDER BY ts, f[12]) AS channel,
           bool_or(event = 'order:pay:done') AS paid
    FROM ev WHERE user_id <> '' GROUP BY 1, 2)
SELECT list(channel ORDER BY start, session_id) AS channels, list(paid ORDER BY start, session_id) AS paid
FROM visits GROUP BY user_id"""
