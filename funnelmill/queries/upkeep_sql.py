"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from funnelmill.queries.shop_sql import (
    LOG_EVENTS_CTE,
    FACT_EVENTS_CTE,
    TIME_FORMAT,
    TIMED_DETAILS,
    decoded_items_cte,
    latest,
    parse_timestamp_sql,
)

_ARRIVED = "arrived AS (SELECT ts::DATE AS event_dt, session_id, user_id, event_ts, event FROM ev)"

FACT_RELOAD_DATES = f"""
WITH {LOG_EVENTS_CTE}, {_ARRIVED}, loaded AS (SELECT * FROM arrived WHERE event_dt BETWEEN '2024-02-26' AND '2024-03-17')
SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM fact_events ANTI JOIN loaded USING (event_dt)"""

FACT_MERGE_LATE = f"""
WITH {LOG_EVENTS_CTE}, {_ARRIVED}
SELECT DISTINCT * FROM arrived ANTI JOIN fact_events USING (session_id, user_id, event_ts, event)
UNION ALL BY NAME SELECT * FROM fact_events"""

FACT_ROWS_PER_DATE = """
SELECT event_dt, count(*) AS row_count, count(DISTINCT (session_id, user_id, event_ts, event)) AS distinct_rows
FROM fact_events GROUP BY event_dt"""

ROLLUP_UPSERT = f"""
WITH {LOG_EVENTS_CTE}, {latest("rollup_timed")}, {decoded_items_cte("latest")},
all_events AS (
    SELECT user_id, session_id, ts, event FROM ev
    UNION ALL SELECT user_id, session_id, ts, event FROM items SEMI JOIN ev USING (user_id, session_id)),
rebuilt AS (SELECT user_id, session_id, {TIMED_DETAILS} FROM all_events GROUP BY 1, 2)
SELECT *, 'updated' AS status FROM rebuilt SEMI JOIN latest USING (user_id, session_id)
UNION ALL SELECT *, 'inserted' FROM rebuilt ANTI JOIN latest USING (user_id, session_id)
UNION ALL SELECT user_id, session_id, event_dt, session_min_ts, session_max_ts, events, 'kept'
FROM latest ANTI JOIN rebuilt USING (user_id, session_id)"""

ROLLUP_BACKFILL_FROM_FACT = f"""
WITH {FACT_EVENTS_CTE}
SELECT user_id, session_id, min(ts)::DATE AS event_dt, min(ts) AS session_min_ts, max(ts) AS session_max_ts,
       list(struct_pack(ts, event) ORDER BY ts, event) AS events
FROM ev GROUP BY user_id, session_id"""

ROLLUP_RUNS_MERGED_READ = """
SELECT run_id, event_dt, count(*) AS sessions, count(nullif(events, '')) AS with_events,
       count(platform) AS with_platform, run_id = (SELECT max(run_id) FROM rollup_plain) AS is_latest
FROM rollup_plain GROUP BY run_id, event_dt"""

ROLLUP_RUNS_CONSOLIDATE = """
SELECT user_id, session_id, event_dt, session_min_ts, session_max_ts, events, run_id,
       min(run_id) OVER session AS first_run_id, count(*) OVER session AS run_count
FROM rollup_timed WINDOW session AS (PARTITION BY user_id, session_id)
QUALIFY run_id = max(run_id) OVER session"""

ROLLUP_RUN_DIFF = """
WITH runs AS (
    SELECT *, dense_rank() OVER (ORDER BY run_id DESC) AS age,
           CASE WHEN events <> '' THEN string_split(events, ',') ELSE [] END AS pieces
    FROM rollup_plain)
SELECT user_id, session_id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
            WHEN list_sort(o.pieces) <> list_sort(n.pieces) THEN 'changed'
            WHEN o.event_dt IS DISTINCT FROM n.event_dt THEN 'redated'
            WHEN o.pieces <> n.pieces THEN 'reordered' ELSE 'same' END AS status,
       len(o.pieces) AS old_pieces, len(n.pieces) AS new_pieces
FROM (SELECT * FROM runs WHERE age = 2) o FULL JOIN (SELECT * FROM runs WHERE age = 1) n USING (user_id, session_id)"""

ROLLUP_INTEGRITY_AUDIT = f"""
WITH {decoded_items_cte("rollup_timed")},
kept AS (
    SELECT run_id, user_id, session_id, count(*) AS size, min(ts) AS first_ts, max(ts) AS last_ts,
           bool_or(ts < before) AS unsorted
    FROM (SELECT *, lag(ts) OVER (PARTITION BY run_id, user_id, session_id ORDER BY place) AS before FROM items)
    GROUP BY ALL)
SELECT * FROM (
    SELECT run_id, user_id, session_id,
           unnest(CASE WHEN size IS NULL THEN ['no_items'] ELSE [
               if(size < len(string_split(events[2:-2], '],[')), 'bad_item', NULL),
               if(unsorted, 'unsorted', NULL),
               if(session_min_ts IS DISTINCT FROM strftime(first_ts, {TIME_FORMAT}), 'wrong_min', NULL),
               if(session_max_ts IS DISTINCT FROM strftime(last_ts, {TIME_FORMAT}), 'wrong_max', NULL),
               if(event_dt IS DISTINCT FROM first_ts::DATE, 'wrong_date', NULL)] END) AS problem,
           coalesce(size, 0) AS items
    FROM rollup_timed LEFT JOIN kept USING (run_id, user_id, session_id))
WHERE problem IS NOT NULL"""

ROLLUP_LEGACY_IMPORT = f"""
WITH {decoded_items_cte("rollup_legacy")}
SELECT run_id, items.session_id AS user_id, items.user_id AS session_id, {TIMED_DETAILS} FROM items GROUP BY 1, 2, 3"""

DECODE_SESSION_EVENTS = f"""
WITH {decoded_items_cte("rollup_timed")}
SELECT run_id, user_id, session_id,
       row_number() OVER (PARTITION BY run_id, user_id, session_id ORDER BY place)::INT AS event_no, ts, event
FROM items"""

SESSION_STEP_INDEX = f"""
WITH {latest("rollup_timed")}, {decoded_items_cte("latest")}
SELECT user_id, session_id, event, event_dt, max(ts) AS last_ts, count(*) AS occurrences FROM items GROUP BY ALL"""

ROLLUP_SORTED_EXPORT = f"""
WITH {latest("rollup_timed")}
SELECT user_id, session_id, event_dt, session_min_ts, session_max_ts, events,
       row_number() OVER (ORDER BY session_min_ts NULLS FIRST, events NULLS FIRST, user_id, session_id) AS sort_position
FROM latest"""

FACT_EXPIRY = """
SELECT event_dt, event, count(*) AS row_count,
       count(DISTINCT (user_id, session_id)) FILTER (user_id IS NOT NULL AND session_id <> '') AS sessions,
       count(DISTINCT nullif(user_id, '')) AS users, (event_dt < '2024-01-22') IS TRUE AS archived
FROM fact_events GROUP BY 1, 2"""

QUARANTINE_REPLAY = f"""
WITH {LOG_EVENTS_CTE},
refused AS (
    SELECT *,
           regexp_extract(event_ts, '^ *([0-9]{{4}})-([0-9][0-9]?)-([0-9][0-9]?)[ T](.*)', ['y', 'm', 'd', 'rest']) AS p
    FROM checked WHERE reason IS NOT NULL),
repaired AS (
    SELECT *, p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || p.rest AS repaired_ts
    FROM refused WHERE reason = 'bad_timestamp'),
replayed AS (
    SELECT file_name, line_no, 'replayed' AS status, ({parse_timestamp_sql("repaired_ts")})::DATE AS event_dt,
           session_id, user_id, repaired_ts AS event_ts, event
    FROM repaired WHERE event_dt IS NOT NULL)
SELECT * FROM replayed UNION ALL BY NAME
SELECT file_name, line_no, reason AS status FROM refused ANTI JOIN replayed USING (file_name, line_no)"""

USER_ERASURE = """
WITH stored AS (
    SELECT 'fact_events' AS table_name, NULL::BIGINT AS run_id, event_dt, user_id FROM fact_events
    UNION ALL SELECT 'rollup_plain', run_id, event_dt, user_id FROM rollup_plain
    UNION ALL SELECT 'rollup_timed', run_id, event_dt, user_id FROM rollup_timed
    UNION ALL SELECT 'rollup_legacy', run_id, event_dt, session_id FROM rollup_legacy),
marked AS (SELECT *, (nullif(user_id, '') IN (SELECT user_id FROM erasure_requests)) IS TRUE AS erased FROM stored)
SELECT table_name, run_id, event_dt,
       count(*) FILTER (erased) AS rows_erased, count(DISTINCT user_id) FILTER (erased) AS users_erased,
       count(*) FILTER (NOT erased) AS rows_left, count(DISTINCT nullif(user_id, '')) FILTER (NOT erased) AS users_left,
       bool_or(erased) AS rewritten
FROM marked GROUP BY 1, 2, 3"""

SESSIONS_BY_START_HOUR = """
SELECT run_id, event_dt, left(session_min_ts, 13) AS start_hour, count(*) AS sessions,
       min(session_min_ts) AS first_start, max(session_min_ts) AS last_start
FROM rollup_timed GROUP BY 1, 2, 3"""
