"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for readability rather than performance."""

STEPS = ("item:view:page", "cart:add:item", "checkout:start:form", "order:pay:done")
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses a string's leading timestamp, or yields NULL if it is invalid."""
    pattern = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
    return f"""CASE WHEN regexp_matches({expr}, {pattern}) AND {expr} NOT LIKE '0000%'
               THEN try_strptime({expr}[:19], {TIME_FORMAT}) END"""


# The next two fragments both define the ``ev`` CTE: one row per event with user_id, session_id, ts and event.
LOG_EVENTS_CTE = f"""
split_lines AS (SELECT *, string_split(line, '|') AS f FROM raw_lines),
checked AS (
    SELECT *, f[1] AS user_id, f[28] AS session_id, f[3] AS event_ts, {parse_timestamp_sql("f[3]")} AS ts,
           f[5] || ':' || f[6] || ':' || f[4] AS event,
           CASE WHEN len(f) < 28 THEN 'too_few_fields'
                WHEN session_id = '' THEN 'empty_session_id'
                WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM split_lines),
ev AS (SELECT * FROM checked WHERE reason IS NULL)"""

FACT_EVENTS_CTE = f"""
ev AS (
    SELECT user_id, session_id, {parse_timestamp_sql("event_ts")} AS ts, event FROM fact_events
    WHERE event_dt IS NOT NULL AND user_id IS NOT NULL AND event IS NOT NULL AND session_id <> '' AND ts IS NOT NULL)"""

NUMBERED_EVENTS_CTE = """
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY ts, event) AS n FROM ev)"""

EVENT_ORDER_WINDOW = "(PARTITION BY user_id, session_id ORDER BY n)"


def latest(table: str) -> str:
    """Build the ``latest`` CTE, which selects the rows with the table's highest run ID."""
    return f"latest AS (SELECT * FROM {table} WHERE run_id = (SELECT max(run_id) FROM {table}))"


def decoded_items_cte(table: str) -> str:
    """Build CTEs that explode event lists into ``pieces`` (all items, null ts if invalid) and ``items`` (valid only)."""
    return f"""
    lists AS (
        SELECT *, string_split(events[2:-2], '],[') AS texts FROM {table}
        WHERE starts_with(events, '[') AND ends_with(events, ']')),
    pieces AS (
        SELECT *, CASE WHEN contains(text, ',') THEN {parse_timestamp_sql("split_part(text, ',', 1)")} END AS ts,
               substr(text, instr(text, ',') + 1) AS event
        FROM (SELECT run_id, user_id, session_id, event_dt, unnest(texts) AS text,
                     generate_subscripts(texts, 1) AS place FROM lists)),
    items AS (SELECT * FROM pieces WHERE ts IS NOT NULL)"""


TOKEN_LIST = "string_agg(event, ',' ORDER BY ts, event)"

TIMED_DETAILS = f"""
    min(ts)::DATE AS event_dt, strftime(min(ts), {TIME_FORMAT}) AS session_min_ts,
    strftime(max(ts), {TIME_FORMAT}) AS session_max_ts,
    string_agg('[' || strftime(ts, {TIME_FORMAT}) || ',' || event || ']', ',' ORDER BY ts, event) AS events"""


def sequence_depth_sql(expr: str, steps: tuple[str, ...] = STEPS) -> str:
    """Build an expression that counts how many leading steps appear in order in an event string."""
    patterns = ["(?s)" + ".*".join(steps[:k]) for k in range(1, len(steps) + 1)]
    return (
        "("
        + " + ".join(
            f"coalesce(regexp_matches({expr}, '{pattern}'), false)::INT"
            for pattern in patterns
        )
        + ")"
    )


def step_time(step: str) -> str:
    """Build an aggregate expression for a step's last occurrence in a session, in epoch seconds."""
    return f"max(epoch(ts)::BIGINT) FILTER (event = '{step}')"


def timed_depth_sql(steps: tuple[str, ...] = STEPS, minutes: str = "30") -> str:
    """Build an aggregate expression for a session's timed funnel depth."""
    when_clauses = " ".join(
        f"WHEN (trunc(({step_time(next_step)} - {step_time(prev_step)}) / 60) BETWEEN 0 AND {minutes}) IS NOT TRUE THEN {k}"
        for k, (prev_step, next_step) in enumerate(zip(steps, steps[1:]), 1)
    )
    return f"CASE WHEN {step_time(steps[0])} IS NULL THEN 0 {when_clauses} ELSE {len(steps)} END"


def funnel(step_count: int = 4) -> str:
    """Build aggregate expressions for the total and per-step counts from a ``depth`` column."""
    step_aggs = ", ".join(
        f"sum((depth >= {k})::INT)::BIGINT AS funnel_step{k}"
        for k in range(1, step_count + 1)
    )
    return f"count(depth) AS total_events, {step_aggs}"
