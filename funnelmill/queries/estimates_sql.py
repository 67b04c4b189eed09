"""DuckDB reference queries that compute the exact values approximated in ``estimates``."""

from funnelmill.queries.shop_sql import FACT_EVENTS_CTE, latest, sequence_depth_sql

_ELIGIBLE_STEPS_CTE = f"""
{latest("rollup_plain")},
faced AS (
    SELECT *, depth >= step_no AS passes
    FROM (SELECT *, {sequence_depth_sql("events")} AS depth, unnest([0, 1, 2, 3, 4]) AS step_no FROM latest))"""

EXACT_FUNNEL_USERS = f"""
WITH {_ELIGIBLE_STEPS_CTE}
SELECT period, date_trunc(period, event_dt)::DATE AS period_start, step_no, count(*) FILTER (passes) AS sessions,
       count(DISTINCT user_id) FILTER (passes) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM faced)
WHERE event_dt IS NOT NULL AND user_id <> '' GROUP BY 1, 2, 3"""

EXACT_FUNNEL = f"WITH {_ELIGIBLE_STEPS_CTE} SELECT step_no, count(*) FILTER (passes) AS sessions FROM faced GROUP BY 1"

TOP_AUDIENCES = f"""
WITH {FACT_EVENTS_CTE}
SELECT event, list(DISTINCT user_id) AS users FROM ev WHERE user_id <> ''
GROUP BY event ORDER BY count(*) DESC, event LIMIT 30"""
