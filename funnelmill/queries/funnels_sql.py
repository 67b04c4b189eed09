"""DuckDB reference queries for ``funnels``."""

from funnelmill.queries.shop_sql import (
    EVENT_ORDER_WINDOW,
    LOG_EVENTS_CTE,
    NUMBERED_EVENTS_CTE,
    STEPS,
    FACT_EVENTS_CTE,
    TOKEN_LIST,
    decoded_items_cte,
    funnel,
    latest,
    sequence_depth_sql,
    step_time,
    timed_depth_sql,
)

_SEQUENCE_DEPTHS = f"{latest('rollup_plain')}, depths AS (SELECT *, {sequence_depth_sql('events')} AS depth FROM latest)"

_TIMED_DEPTHS = f"""
{latest("rollup_timed")}, {decoded_items_cte("latest")},
depths AS (
    SELECT user_id, session_id, latest.event_dt, {timed_depth_sql()} AS depth
    FROM latest LEFT JOIN items USING (user_id, session_id) GROUP BY 1, 2, 3)"""

_REPORT = f"SELECT {funnel()} FROM depths WHERE event_dt BETWEEN '2024-01-10' AND '2024-02-22'"

SEQUENCE_FUNNEL_REPORT = f"WITH {_SEQUENCE_DEPTHS} {_REPORT}"

TIMED_FUNNEL_REPORT = f"WITH {_TIMED_DEPTHS} {_REPORT}"

_REQUESTED_STEPS = """
steps AS (
    SELECT *, replace(replace(regexp_escape(step), '_', '.'), '\\%', '.*') AS regex
    FROM (SELECT *, unnest(list) AS step, generate_subscripts(list, 1)::INT AS step_no
          FROM (SELECT *, string_split(nullif(rtrim(funnel_events, ','), ''), ',') AS list FROM funnel_requests)))"""


def _valid_steps_cte(table: str) -> str:
    return f"""
    {_REQUESTED_STEPS},
    valid AS (
        SELECT request_id, step_no, step, regex, coalesce(run_id, (SELECT max(run_id) FROM {table})) AS run,
               try_cast(start_date AS DATE) AS first_day, try_cast(end_date AS DATE) AS last_day,
               coalesce(window_minutes, 30) AS allowed
        FROM steps WHERE first_day::VARCHAR = start_date AND last_day::VARCHAR = end_date
                     AND length(start_date) = 10 AND length(end_date) = 10),
    faced AS (
        SELECT * FROM valid LEFT JOIN {table} ON run_id = run AND event_dt BETWEEN first_day AND last_day)"""


SEQUENCE_FUNNEL_REQUESTS = f"""
WITH {_valid_steps_cte("rollup_plain")},
patterns AS (
    SELECT request_id, step_no, string_agg(regex, '.*') OVER (PARTITION BY request_id ORDER BY step_no) AS pattern
    FROM valid)
SELECT request_id, step_no, step, count(run_id) AS total_events,
       if(total_events > 0, count(*) FILTER (regexp_matches(events, '(?s)' || pattern)), NULL) AS passed
FROM faced JOIN patterns USING (request_id, step_no) GROUP BY 1, 2, 3"""

TIMED_FUNNEL_REQUESTS = f"""
WITH {_valid_steps_cte("rollup_timed")}, {decoded_items_cte("rollup_timed")},
times AS (SELECT run_id, user_id, session_id, event AS step, max(epoch(ts)) AS t FROM items GROUP BY ALL),
hops AS (
    SELECT *, if(step_no = 1, t IS NOT NULL, trunc((t - lag(t) OVER so_far) / 60) BETWEEN 0 AND allowed) AS fits
    FROM faced LEFT JOIN times USING (run_id, user_id, session_id, step)
    WINDOW so_far AS (PARTITION BY request_id, user_id, session_id ORDER BY step_no)),
judged AS (
    SELECT *, bool_and(fits IS TRUE) OVER (PARTITION BY request_id, user_id, session_id ORDER BY step_no) AS passes
    FROM hops)
SELECT request_id, step_no, step, count(run_id) AS total_events,
       if(total_events > 0, count(*) FILTER (passes), NULL) AS passed
FROM judged GROUP BY 1, 2, 3"""

FUNNEL_STEP_LINT = f"""
WITH {_REQUESTED_STEPS}, tokens AS (SELECT event, count(*) AS n FROM fact_events GROUP BY event)
SELECT request_id, step_no, step, coalesce(sum(n) FILTER (event = step), 0)::BIGINT AS exact_rows,
       coalesce(sum(n), 0)::BIGINT AS matched_rows, count(event) AS matched_tokens
FROM steps LEFT JOIN tokens ON regexp_matches(event, '(?s)' || regex) GROUP BY 1, 2, 3"""

TIMED_FUNNEL_FLAGS = f"""
WITH {_TIMED_DEPTHS}
SELECT user_id, session_id, event_dt, {", ".join(f"(depth >= {k})::INT AS funnel_step{k}" for k in range(1, 5))}, depth
FROM depths"""

_BY_WEEK = """
date_trunc('week', event_dt)::DATE AS week_start, count(*) AS sessions, count(*) FILTER (depth = 4) AS converted
FROM depths GROUP BY week_start"""

WEEKLY_CONVERSION_IN_SQL = f"""
(WITH {_SEQUENCE_DEPTHS} SELECT 'sequence' AS funnel, {_BY_WEEK})
UNION ALL (WITH {_TIMED_DEPTHS} SELECT 'timed', {_BY_WEEK})"""

FUNNEL_DAILY_TREND = f"""
WITH {_SEQUENCE_DEPTHS}, daily AS (SELECT event_dt, {funnel()} FROM depths WHERE event_dt IS NOT NULL GROUP BY 1)
SELECT *, funnel_step4 / nullif(funnel_step1, 0) AS conversion,
       sum(funnel_step4) OVER week / nullif(sum(funnel_step1) OVER week, 0) AS conversion_7d
FROM daily WINDOW week AS (ORDER BY event_dt RANGE INTERVAL 6 DAYS PRECEDING)"""

FUNNEL_ANOMALY_DAYS = f"""
WITH {_SEQUENCE_DEPTHS},
daily AS (
    SELECT event_dt, step_no, count(*) FILTER (depth >= step_no - 1) AS entered,
           count(*) FILTER (depth >= step_no) AS passed
    FROM (SELECT *, unnest([2, 3, 4]) AS step_no FROM depths) WHERE event_dt IS NOT NULL GROUP BY 1, 2),
based AS (
    SELECT *, sum(passed) OVER past / nullif(sum(entered) OVER past, 0) AS baseline FROM daily
    WINDOW past AS (PARTITION BY step_no ORDER BY event_dt
                    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, (passed - entered * baseline) / nullif(sqrt(entered * baseline * (1 - baseline)), 0) AS z_score,
       coalesce(round(abs(z_score), 6) > 3, false) AS unusual
FROM based"""

FUNNEL_BY_SEGMENT = f"""
WITH {LOG_EVENTS_CTE},
depths AS (
    SELECT first(f[14] ORDER BY ts, f[14], f[12]) AS platform, first(f[12] ORDER BY ts, f[14], f[12]) AS channel,
           {timed_depth_sql()} AS depth
    FROM ev GROUP BY user_id, session_id)
SELECT platform, channel, {funnel()} FROM depths GROUP BY CUBE (platform, channel)"""

FUNNEL_PER_ITEM = f"""
WITH {LOG_EVENTS_CTE},
depths AS (SELECT f[7] AS item, {timed_depth_sql()} AS depth FROM ev WHERE item <> '' GROUP BY user_id, session_id, item)
SELECT item, {funnel()} FROM depths GROUP BY item"""

FUNNEL_DROPOFF_AND_HOP_TIMES = f"""
WITH {FACT_EVENTS_CTE},
depths AS (
    SELECT {timed_depth_sql()} AS depth, [{", ".join(map(step_time, STEPS))}] AS t FROM ev GROUP BY user_id, session_id),
hops AS (
    SELECT step_no, count(depth) AS entered, count(*) FILTER (depth >= step_no) AS passed,
           list_sort(list(t[step_no] - t[step_no - 1]) FILTER (depth >= step_no)) AS seconds
    FROM (VALUES (2), (3), (4)) s(step_no) LEFT JOIN depths ON depth >= step_no - 1 GROUP BY step_no)
SELECT step_no, entered, passed, (entered - passed) / nullif(entered, 0) AS drop_rate,
       list_avg(seconds) AS mean_seconds, seconds[(passed + 1) // 2] AS median_seconds,
       seconds[(9 * passed + 9) // 10] AS p90_seconds
FROM hops"""

TIMED_FUNNEL_WINDOW_SWEEP = f"WITH {FACT_EVENTS_CTE} " + " UNION ALL ".join(
    f"""SELECT {minutes} AS window_minutes, {funnel()}
        FROM (SELECT {timed_depth_sql(minutes=minutes)} AS depth FROM ev GROUP BY user_id, session_id)"""
    for minutes in ("0", "1", "5", "15", "30", "60", "720")
)

FUNNEL_RULE_COMPARISON = f"""
WITH {FACT_EVENTS_CTE}
SELECT *, count(*) AS sessions
FROM (SELECT {sequence_depth_sql(TOKEN_LIST)} AS sequence_depth, {timed_depth_sql()} AS timed_depth
      FROM ev GROUP BY user_id, session_id)
GROUP BY ALL"""

FUNNEL_DROPOFF_NEXT_EVENTS = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE},
depths AS (SELECT user_id, session_id, {timed_depth_sql()} AS depth FROM ev GROUP BY 1, 2),
exits AS (
    SELECT depth, first(following ORDER BY n DESC) AS next_event
    FROM (SELECT *, lead(event) OVER {EVENT_ORDER_WINDOW} AS following FROM numbered) JOIN depths USING (user_id, session_id)
    WHERE depth BETWEEN 1 AND 3 AND event = {list(STEPS)}[depth] GROUP BY user_id, session_id, depth)
SELECT depth, next_event, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY depth) AS share
FROM exits GROUP BY 1, 2"""

# All ordered matches of a prefix of the steps, with their start, end and step count.
_CHAINS = f"""
chains AS (
    SELECT user_id, session_id, 1 AS size, n AS first_n, ts AS first_ts, n AS last_n, ts AS last_ts
    FROM numbered WHERE event = '{STEPS[0]}'
    UNION
    SELECT user_id, session_id, size + 1, first_n, first_ts, n, ts FROM chains JOIN numbered USING (user_id, session_id)
    WHERE n > last_n AND event = {list(STEPS)}[size + 1])"""

FUNNEL_TOTAL_WINDOW = f"""
WITH RECURSIVE {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE}, {_CHAINS},
sizes AS (
    SELECT user_id, session_id, size FROM chains WHERE date_diff('second', first_ts, last_ts) <= 1800
    UNION ALL SELECT user_id, session_id, 0 FROM ev)
SELECT {funnel()} FROM (SELECT max(size) AS depth FROM sizes GROUP BY user_id, session_id)"""

FUNNEL_WITH_EXCLUSIONS = f"""
WITH RECURSIVE {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE}, {_CHAINS},
judged AS (
    SELECT user_id, session_id, size, NOT EXISTS (
        SELECT 1 FROM numbered bad
        WHERE bad.user_id = chains.user_id AND bad.session_id = chains.session_id AND n BETWEEN first_n AND last_n
          AND event IN ('cart:remove:item', 'order:pay:error')) AS clean
    FROM chains),
best AS (SELECT size AS step_no, bool_or(clean) AS clean FROM judged GROUP BY user_id, session_id, size)
SELECT step_no, count(*) FILTER (clean) AS passed, count(*) FILTER (NOT clean) AS excluded
FROM (VALUES (1), (2), (3), (4)) s(step_no) LEFT JOIN best USING (step_no) GROUP BY step_no"""

FUNNEL_CONSECUTIVE_STEPS = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE},
collapsed AS (SELECT * FROM numbered QUALIFY event IS DISTINCT FROM lag(event) OVER {EVENT_ORDER_WINDOW}),
attempts AS (
    SELECT *, CASE WHEN event <> 'checkout:start:form' THEN 0
                   WHEN lead(event, 1) OVER places IS DISTINCT FROM 'checkout:enter:address' THEN 1
                   WHEN lead(event, 2) OVER places IS DISTINCT FROM 'checkout:choose:shipping' THEN 2
                   WHEN lead(event, 3) OVER places IS DISTINCT FROM 'order:pay:done' THEN 3 ELSE 4 END AS size
    FROM collapsed WINDOW places AS {EVENT_ORDER_WINDOW})
SELECT {funnel()} FROM (SELECT max(size) AS depth FROM attempts GROUP BY user_id, session_id)"""

FUNNEL_ANY_ORDER = f"""
WITH {FACT_EVENTS_CTE},
hits AS (SELECT DISTINCT * FROM ev WHERE event IN {STEPS}),
sizes AS (
    SELECT user_id, session_id, count(DISTINCT b.event) AS size FROM hits a JOIN hits b USING (user_id, session_id)
    WHERE date_diff('second', a.ts, b.ts) BETWEEN 0 AND 1800 GROUP BY user_id, session_id, a.ts
    UNION ALL SELECT user_id, session_id, 0 FROM ev)
SELECT {funnel()} FROM (SELECT max(size) AS depth FROM sizes GROUP BY user_id, session_id)"""

_LATER_STEPS = ", ".join(
    f"""s{k} AS (
    SELECT *, (SELECT min(ts) FROM acts WHERE acts.who = s{k - 1}.who AND event = '{STEPS[k - 1]}'
               AND ts BETWEEN t{k - 1} AND entry + INTERVAL 604800 SECONDS) AS t{k} FROM s{k - 1})"""
    for k in (2, 3, 4)
)


def _seven_day_funnel_sql(by: str = "") -> str:
    """Build seven-day funnel SQL for each ``who`` in ``acts``. ``by`` is an extra group key with a trailing comma."""
    return f"""
    s1 AS (SELECT who, {by} min(ts) AS entry, min(ts) AS t1 FROM acts WHERE event = '{STEPS[0]}' GROUP BY ALL),
    {_LATER_STEPS}
    SELECT entry::DATE AS entry_dt, {by} count(t1) AS funnel_step1, count(t2) AS funnel_step2,
           count(t3) AS funnel_step3, count(t4) AS funnel_step4
    FROM s4 GROUP BY ALL"""


USER_FUNNEL_ACROSS_SESSIONS = f"""
WITH {FACT_EVENTS_CTE}, acts AS (SELECT user_id AS who, ts, event FROM ev WHERE user_id <> ''), {_seven_day_funnel_sql()}"""

PERSON_FUNNEL_ACROSS_DEVICES = f"""
WITH RECURSIVE {LOG_EVENTS_CTE},
named AS (SELECT 'u' || nullif(user_id, '') AS account, 'd' || nullif(f[24], '') AS device, ts, event FROM ev),
links AS MATERIALIZED (SELECT account AS a, device AS b FROM named UNION SELECT device, account FROM named),
reached AS (SELECT a AS origin, a FROM links UNION SELECT origin, b FROM reached JOIN links USING (a)),
persons AS (SELECT origin, min(a) AS who, count(*) FILTER (a LIKE 'u%') AS user_ids FROM reached GROUP BY 1),
acts AS (SELECT who, user_ids, ts, event FROM named JOIN persons ON origin = coalesce(account, device)),
{_seven_day_funnel_sql("user_ids,")}"""


def _both_funnels_sql(rollup_name: str, events: str) -> str:
    def funnel_counts_sql(funnel_type: str, depth_expr: str) -> str:
        return f"""
        SELECT '{rollup_name}' AS rollup_name, '{funnel_type}' AS funnel, {funnel()} FROM (
            SELECT {depth_expr} AS depth FROM ev
            GROUP BY user_id, session_id HAVING min(ts)::DATE BETWEEN '2024-02-12' AND '2024-03-10')"""

    sequence = funnel_counts_sql("sequence", sequence_depth_sql(TOKEN_LIST))
    timed = funnel_counts_sql("timed", timed_depth_sql())
    return f"(WITH {events} {sequence} UNION ALL {timed})"


NAMED_ROLLUP_FUNNELS = f"{_both_funnels_sql('backfill', FACT_EVENTS_CTE)} UNION ALL {_both_funnels_sql('live', LOG_EVENTS_CTE)}"
