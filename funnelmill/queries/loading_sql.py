"""DuckDB reference queries for ``loading``."""

from funnelmill.queries.shop_sql import (
    LOG_EVENTS_CTE,
    TIMED_DETAILS,
    TOKEN_LIST,
    funnel,
    sequence_depth_sql,
    timed_depth_sql,
)

PARSE_EVENTS = f"""
WITH {LOG_EVENTS_CTE}
SELECT file_name, line_no, user_id, session_id, ts, epoch_ms(ts) AS epoch_ms,
       f[5] AS category, f[6] AS action, f[4] AS event_name, event
FROM ev"""

PARSE_REJECTS = f"""
WITH {LOG_EVENTS_CTE}
SELECT file_name, line_no, reason, len(f)::INT AS field_count, line FROM checked WHERE reason IS NOT NULL"""

STRICT_LOAD_CHECK = f"""
WITH {LOG_EVENTS_CTE},
judged AS (
    SELECT file_name, line_no,
           CASE WHEN len(string_split(rtrim(line, '|'), '|')) < 28 THEN 'too_few_fields'
                WHEN ts IS NULL THEN 'bad_timestamp' END AS fatal
    FROM checked)
SELECT file_name, count(*) AS line_count, count(fatal) AS fatal_lines,
       min(line_no) FILTER (fatal IS NOT NULL) AS first_fatal_line_no,
       arg_min(fatal, line_no) FILTER (fatal IS NOT NULL) AS first_reason, count(fatal) = 0 AS loadable
FROM judged GROUP BY file_name"""

FILE_PATTERN_SCAN = f"""
WITH {LOG_EVENTS_CTE}
SELECT file_name, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (reason = 'empty_session_id') AS empty_session_id,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM checked WHERE regexp_full_match(file_name, 'logs/2024-03-[^/]*/[^/]*[.]gz') GROUP BY file_name"""

LATE_ARRIVAL_PROFILE = f"""
WITH {LOG_EVENTS_CTE}, delays AS (SELECT *, date_diff('second', ts, date_trunc('second', landed_at)) AS delay FROM ev)
SELECT ts::DATE AS event_dt, count(*) AS line_count, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 86400) AS within_1d,
       count(*) FILTER (delay BETWEEN 86401 AND 259200) AS within_3d, count(*) FILTER (delay > 259200) AS later,
       max(delay) AS max_delay_seconds, count(DISTINCT file_name) AS file_count
FROM delays GROUP BY 1"""

FACT_LOAD = f"WITH {LOG_EVENTS_CTE} SELECT ts::DATE AS event_dt, session_id, user_id, event_ts, event FROM ev"

SESSION_ROLLUP_DAY = f"""
WITH {LOG_EVENTS_CTE}
SELECT user_id, session_id, min(ts)::DATE AS event_dt, strftime(min(ts), '%Y-%m-%d 00:00:00') AS session_min_ts,
       strftime(max(ts), '%Y-%m-%d 00:00:00') AS session_max_ts, {TOKEN_LIST} AS events
FROM ev GROUP BY user_id, session_id"""

SESSION_ROLLUP_TIMED = f"WITH {LOG_EVENTS_CTE} SELECT user_id, session_id, {TIMED_DETAILS} FROM ev GROUP BY 1, 2"

_REPORTED = "FROM ev GROUP BY user_id, session_id HAVING min(ts)::DATE BETWEEN '2024-02-27' AND '2024-03-15'"

RAW_TO_SEQUENCE_FUNNEL = f"""
WITH {LOG_EVENTS_CTE} SELECT {funnel()} FROM (SELECT {sequence_depth_sql(TOKEN_LIST)} AS depth {_REPORTED})"""

RAW_TO_TIMED_FUNNEL = f"WITH {LOG_EVENTS_CTE} SELECT {funnel()} FROM (SELECT {timed_depth_sql()} AS depth {_REPORTED})"

_CART_TO_PAYMENT = ("cart:add:item", "order:pay:done")

FULL_RUN_RESUME = f"""
WITH {LOG_EVENTS_CTE},
days AS (SELECT ts::DATE AS event_dt, count(*) AS fact_rows FROM ev GROUP BY 1),
started AS (
    SELECT min(ts)::DATE AS event_dt, count(*) AS size, {sequence_depth_sql(TOKEN_LIST, _CART_TO_PAYMENT)} AS in_sequence,
           {timed_depth_sql(_CART_TO_PAYMENT)} AS in_time
    FROM ev GROUP BY user_id, session_id)
SELECT event_dt, fact_rows, count(size) AS sessions, coalesce(sum(size), 0)::BIGINT AS session_events,
       count(*) FILTER (in_sequence = 2) AS sequence_passed, count(*) FILTER (in_time = 2) AS timed_passed
FROM days LEFT JOIN started USING (event_dt) GROUP BY event_dt, fact_rows"""

_TYPED_STEPS = ("web:evt:view", "web:evt:click", "web:evt:purchase")

TYPED_EVENTS_FUNNELS = rf"""
WITH ev AS (
    SELECT user_id, date_trunc('second', ts) AS ts, 'web:evt:' || event_type AS event FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND NOT regexp_matches(event_type, '[|\[\]\r\n]')),
depths AS (
    SELECT {sequence_depth_sql(TOKEN_LIST, _TYPED_STEPS)} AS sequence, {timed_depth_sql(_TYPED_STEPS)} AS timed_30,
           {timed_depth_sql(_TYPED_STEPS, "720")} AS timed_720
    FROM ev GROUP BY user_id, ts::DATE)
SELECT 'sequence' AS funnel, {funnel(3)} FROM (SELECT sequence AS depth FROM depths)
UNION ALL SELECT 'timed_30', {funnel(3)} FROM (SELECT timed_30 AS depth FROM depths)
UNION ALL SELECT 'timed_720', {funnel(3)} FROM (SELECT timed_720 AS depth FROM depths)"""
