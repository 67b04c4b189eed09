"""DuckDB SQL equivalents of the final ``streams`` results, as batch queries over all log lines."""

from funnelmill.queries.loading_sql import FACT_LOAD, SESSION_ROLLUP_TIMED
from funnelmill.queries.shop_sql import (
    LOG_EVENTS_CTE,
    TOKEN_LIST,
    funnel,
    sequence_depth_sql,
    timed_depth_sql,
)

_TIMELY = f"{LOG_EVENTS_CTE}, timely AS (SELECT * FROM ev WHERE landed_at BETWEEN ts AND ts + INTERVAL 48 HOURS)"

STREAM_FACT_INGEST = FACT_LOAD

STREAM_SESSION_ROLLUP = SESSION_ROLLUP_TIMED

STREAM_DEDUPE_EVENTS = f"""
WITH {_TIMELY}
SELECT DISTINCT f[2] AS event_id, user_id, session_id, event_ts, event, ts::DATE AS event_dt FROM timely"""

STREAM_HOURLY_EVENT_COUNTS = f"""
WITH {_TIMELY}
SELECT date_trunc('hour', ts) AS hour_start, event, count(*) AS event_count,
       count(*) FILTER (user_id = '') AS anonymous_count
FROM timely GROUP BY 1, 2"""

STREAM_SEQUENCE_FUNNEL = f"""
WITH {LOG_EVENTS_CTE}
SELECT event_dt, {funnel()}
FROM (SELECT min(ts)::DATE AS event_dt, {sequence_depth_sql(TOKEN_LIST)} AS depth FROM ev GROUP BY user_id, session_id)
GROUP BY event_dt"""

STREAM_TIMED_FUNNEL = f"""
WITH {LOG_EVENTS_CTE}
SELECT event_dt, {funnel()}
FROM (SELECT min(ts)::DATE AS event_dt, {timed_depth_sql()} AS depth FROM ev GROUP BY user_id, session_id)
GROUP BY event_dt"""

STREAM_GAP_SESSIONS = f"""
WITH {_TIMELY},
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS gap
    FROM timely WHERE user_id <> ''),
visits AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       bool_or(event = 'order:pay:done') AS paid
FROM visits GROUP BY user_id, visit"""

STREAM_ABANDONMENT_ALERTS = f"""
WITH {_TIMELY}
SELECT DISTINCT user_id, session_id, ts AS added_at, ts + INTERVAL 1860 SECONDS AS due_at
FROM timely a
WHERE event = 'cart:add:item' AND NOT EXISTS (
    SELECT 1 FROM timely c WHERE c.user_id = a.user_id AND c.session_id = a.session_id
    AND c.event = 'checkout:start:form' AND date_diff('second', a.ts, c.ts) BETWEEN -59 AND 1859)"""
