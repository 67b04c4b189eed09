"""DuckDB reference queries for ``conversions``."""

from funnelmill.queries.shop_sql import (
    LOG_EVENTS_CTE,
    NUMBERED_EVENTS_CTE,
    STEPS,
    FACT_EVENTS_CTE,
    latest,
    sequence_depth_sql,
    timed_depth_sql,
)

FUNNEL_EXPERIMENT_LIFT = f"""
WITH {LOG_EVENTS_CTE},
assigned AS (
    SELECT user_id, min(f[25]) AS variant FROM ev WHERE user_id <> '' AND f[25] <> ''
    GROUP BY user_id HAVING count(DISTINCT f[25]) = 1),
depths AS (SELECT user_id, {timed_depth_sql(STEPS[1:3])} AS depth FROM ev GROUP BY user_id, session_id),
rates AS (
    SELECT variant, count(DISTINCT user_id) AS entered, count(DISTINCT user_id) FILTER (depth = 2) AS converted,
           converted / entered AS rate
    FROM assigned JOIN depths USING (user_id) WHERE depth > 0 GROUP BY variant),
compared AS (
    SELECT v.*, a.rate AS rate_a, a.entered AS entered_a, (v.converted + a.converted) / (v.entered + a.entered) AS p
    FROM rates v LEFT JOIN rates a ON a.variant = 'A' AND v.variant <> 'A')
SELECT variant, entered, converted, rate, rate / nullif(rate_a, 0) - 1 AS lift,
       (rate - rate_a) / nullif(sqrt(p * (1 - p) * (1 / entered + 1 / entered_a)), 0) AS z_score
FROM compared"""

CONVERSION_CORRELATED_EVENTS = f"""
WITH {FACT_EVENTS_CTE}, {NUMBERED_EVENTS_CTE},
histories AS (
    SELECT max(paid_n) IS NOT NULL AS paid, list(DISTINCT event) AS tokens
    FROM (SELECT *, min(n) FILTER (event = 'order:pay:done') OVER (PARTITION BY user_id, session_id) AS paid_n
          FROM numbered)
    WHERE paid_n IS NULL OR n < paid_n GROUP BY user_id, session_id HAVING bool_or(event = 'cart:add:item')),
counts AS (
    SELECT event, count(*) FILTER (paid) AS a, count(*) FILTER (NOT paid) AS b,
           (SELECT count(*) FROM histories WHERE paid) - a AS c,
           (SELECT count(*) FROM histories WHERE NOT paid) - b AS d
    FROM (SELECT paid, unnest(tokens) AS event FROM histories) WHERE event <> 'cart:add:item' GROUP BY event)
SELECT event, a AS converted_with, b AS dropped_with, c AS converted_without, d AS dropped_without,
       (a + 0.5)::DOUBLE * (d + 0.5) / ((b + 0.5)::DOUBLE * (c + 0.5)) AS odds_ratio
FROM counts"""

CONVERSION_ATTRIBUTION = f"""
WITH {LOG_EVENTS_CTE},
visits AS (
    SELECT user_id, session_id, min(ts) AS start, first(f[12] ORDER BY ts, f[12]) AS channel,
           bool_or(event = 'order:pay:done') AS paid
    FROM ev WHERE user_id <> '' GROUP BY 1, 2),
touches AS (
    SELECT t.channel, row_number() OVER (conversion ORDER BY t.start, t.channel) = 1 AS is_first,
           t.session_id = c.session_id AS is_last, 1 / count(*) OVER conversion AS credit
    FROM visits c JOIN visits t ON t.user_id = c.user_id AND date_diff('second', t.start, c.start) BETWEEN 0 AND 604800
    WHERE c.paid WINDOW conversion AS (PARTITION BY c.user_id, c.session_id))
SELECT channel, count(*) FILTER (is_first) AS first_touch, count(*) FILTER (is_last) AS last_touch,
       coalesce(sum(credit), 0) AS linear_credit
FROM (SELECT DISTINCT channel FROM visits) LEFT JOIN touches USING (channel) GROUP BY channel"""

ABANDONED_CART_RECOVERY = f"""
WITH {FACT_EVENTS_CTE},
carts AS (
    SELECT user_id, session_id, max(ts) AS abandoned_at, count(*) AS cart_adds
    FROM ev WHERE user_id <> '' AND event = 'cart:add:item' GROUP BY 1, 2),
payments AS (SELECT * FROM ev WHERE event = 'order:pay:done')
SELECT *, (SELECT min(ts) FROM payments p WHERE p.user_id = c.user_id AND p.session_id <> c.session_id
           AND date_diff('second', abandoned_at, ts) BETWEEN 1 AND 604800) AS recovered_at
FROM carts c
WHERE NOT EXISTS (
    SELECT 1 FROM payments p WHERE p.user_id = c.user_id AND p.session_id = c.session_id AND ts >= abandoned_at)"""

FUNNEL_RATE_MARGINS = f"""
WITH {latest("rollup_plain")},
faced AS (SELECT *, {sequence_depth_sql("events")} AS depth, unnest([2, 3, 4]) AS step_no FROM latest),
visits AS (
    SELECT step_no, count(*) AS e, count(*) FILTER (depth >= step_no) AS p
    FROM faced WHERE depth >= step_no - 1 GROUP BY step_no, user_id, if(user_id = '', session_id, NULL)),
hops AS (
    SELECT step_no, count(*) AS visitors, sum(e)::BIGINT AS entered, sum(p)::BIGINT AS passed, passed / entered AS rate
    FROM visits GROUP BY 1)
SELECT hops.*, 1.96 * sqrt(visitors / nullif(visitors - 1, 0) * sum((p - rate * e) ** 2)) / entered AS margin,
       1.96 * sqrt(rate * (1 - rate) / entered) AS naive_margin
FROM hops JOIN visits USING (step_no) GROUP BY 1, 2, 3, 4, 5"""

CONVERSION_CHANGE_BY_SEGMENT = f"""
WITH {LOG_EVENTS_CTE},
depths AS (
    SELECT first(f[14] ORDER BY ts, f[14], f[12]) AS platform, first(f[12] ORDER BY ts, f[14], f[12]) AS channel,
           {timed_depth_sql()} AS depth, date_trunc('week', min(ts))::DATE AS own_week
    FROM ev GROUP BY user_id, session_id HAVING depth > 0),
compared AS (
    SELECT *, own_week = week_start AS later
    FROM depths JOIN (SELECT DISTINCT own_week AS week_start FROM depths) ON week_start - own_week IN (0, 7)),
cells AS (
    SELECT week_start, platform, channel,
           count(*) FILTER (NOT later) AS entered_before, count(*) FILTER (NOT later AND depth = 4) AS converted_before,
           count(*) FILTER (later) AS entered_after, count(*) FILTER (later AND depth = 4) AS converted_after
    FROM compared GROUP BY 1, 2, 3),
weighed AS (
    SELECT *, entered_before / nullif(sum(entered_before) OVER (PARTITION BY week_start), 0) AS w0,
           entered_after / sum(entered_after) OVER (PARTITION BY week_start) AS w1,
           converted_before / nullif(entered_before, 0) AS r0, converted_after / nullif(entered_after, 0) AS r1
    FROM cells)
SELECT * EXCLUDE (w0, w1, r0, r1), coalesce(r1 - r0, 0) * (w0 + w1) / 2 AS rate_effect,
       (w1 - w0) * list_avg([r0, r1]) AS mix_effect
FROM weighed"""

DAYS_TO_FIRST_PAYMENT = f"""
WITH {FACT_EVENTS_CTE},
days AS (
    SELECT ts::DATE AS day, count(DISTINCT user_id) AS users, min(ts) AS opens, max(ts) AS closes,
           day - lag(day, 1, day) OVER (ORDER BY day) > 28 AS follows_silence
    FROM ev GROUP BY 1),
stretches AS (SELECT *, count_if(follows_silence) OVER (ORDER BY day) AS stretch FROM days),
main AS (
    SELECT *, users >= 0.05 * avg(users) OVER () AS has_traffic FROM stretches
    WHERE stretch = (SELECT stretch FROM stretches GROUP BY 1 ORDER BY sum(users) DESC, 1 LIMIT 1)),
observed AS (SELECT min(opens) AS data_start, max(closes) FILTER (has_traffic) AS data_end FROM main),
placed AS (
    SELECT *, ts BETWEEN data_start AND data_end AS is_observed
    FROM ev, observed WHERE user_id <> '' AND event IN ('cart:add:item', 'order:pay:done')),
seen AS (SELECT * FROM placed WHERE is_observed),
carts AS (SELECT user_id, min(ts) AS entry FROM seen WHERE event = 'cart:add:item' GROUP BY 1),
waits AS (
    SELECT date_trunc('week', entry)::DATE AS entry_week,
           min(ts) FILTER (event = 'order:pay:done' AND ts >= entry) AS paid,
           (date_diff('second', entry, coalesce(paid, max(data_end))) // 86400)::INT AS waited
    FROM carts JOIN seen USING (user_id) GROUP BY user_id, entry),
exits AS (
    SELECT entry_week, day_no, count(paid) FILTER (waited = day_no) AS converted,
           count(*) FILTER (waited = day_no AND paid IS NULL) AS censored, count(*) FILTER (waited >= day_no) AS waiting
    FROM (SELECT DISTINCT entry_week, waited AS day_no FROM waits) JOIN waits USING (entry_week) GROUP BY 1, 2)
SELECT *, 1 - product(1 - converted / waiting) OVER (PARTITION BY entry_week ORDER BY day_no) AS converted_share
FROM exits
UNION ALL BY NAME
SELECT date_trunc('week', ts)::DATE AS entry_week, count(*) AS set_aside FROM placed WHERE NOT is_observed GROUP BY 1"""

CART_VALUE_BY_EXIT_STEP = f"""
WITH {LOG_EVENTS_CTE},
carts AS (
    SELECT user_id, session_id, (max(ts) FILTER (event = 'cart:add:item'))::DATE AS event_dt,
           {timed_depth_sql(STEPS[1:])} AS depth
    FROM ev GROUP BY 1, 2),
added AS (
    SELECT user_id, session_id, last(event ORDER BY ts, event) = 'cart:add:item' AS kept,
           max(round(100 * try_cast(f[8] AS DOUBLE)))
               FILTER (event = 'cart:add:item' AND f[8] SIMILAR TO '[0-9]{{1,9}}([.][0-9][0-9]?)?') AS cents
    FROM ev WHERE event IN ('cart:add:item', 'cart:remove:item')
    GROUP BY user_id, session_id, f[7] HAVING bool_or(event = 'cart:add:item'))
SELECT event_dt, depth, count(DISTINCT (user_id, session_id)) AS carts, count(*) FILTER (kept) AS items,
       count(*) FILTER (NOT kept) AS removed_items, count(*) FILTER (kept AND cents IS NULL) AS unpriced_items,
       coalesce(sum(cents) FILTER (kept), 0)::BIGINT AS value_cents
FROM carts JOIN added USING (user_id, session_id) GROUP BY 1, 2"""

SEARCH_TERM_OUTCOMES = f"""
WITH {LOG_EVENTS_CTE},
searches AS (
    SELECT user_id, session_id, ts, min(f[26]) AS search_text
    FROM ev WHERE event = 'search:submit:query' AND f[26] <> '' GROUP BY 1, 2, 3),
credited AS (
    SELECT (ev.user_id, ev.session_id) AS visit, event, search_text
    FROM ev ASOF JOIN searches s ON ev.user_id = s.user_id AND ev.session_id = s.session_id AND ev.ts >= s.ts)
SELECT search_text, count(DISTINCT visit) AS searched,
       count(DISTINCT visit) FILTER (event = 'item:view:page') AS viewed,
       count(DISTINCT visit) FILTER (event = 'cart:add:item') AS added,
       count(DISTINCT visit) FILTER (event = 'order:pay:done') AS paid
FROM credited GROUP BY 1"""
