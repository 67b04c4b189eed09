"""The funnel rules as SQL functions, for analysts who query the rollups directly.

    SELECT sum(passes_timed_funnel(events, 'cart:add:item,order:pay:done')) FROM timed_sessions

They are defined in SQL, so Spark inlines them and no Python runs on the executors.
"""

from pyspark.sql import SparkSession

from funnelmill.functions.event_lists import ITEM_SEPARATOR
from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES
from funnelmill.functions.times import MINUTE, TIME_LENGTH, TIME_PATTERN

_WINDOW_PARAMETER = f"window_minutes INT DEFAULT {DEFAULT_WINDOW_MINUTES}"

_FUNCTION_DEFINITIONS = (
    "funnel_steps(steps STRING) RETURNS ARRAY<STRING> RETURN split(nullif(trim(TRAILING ',' FROM steps), ''), ',')",
    rf"""funnel_step_times(events STRING, steps ARRAY<STRING>) RETURNS ARRAY<TIMESTAMP_NTZ> RETURN
        transform(steps, step -> array_max(transform(
            filter(
                IF(events LIKE '[%]', split(substring(events, 2, length(events) - 2), r'{ITEM_SEPARATOR}'), NULL),
                item -> substring(item, nullif(instr(item, ','), 0) + 1) = step AND item RLIKE r'^{TIME_PATTERN}'),
            item -> try_cast(substring(item, 1, {TIME_LENGTH}) AS TIMESTAMP_NTZ))))""",
    f"""funnel_depth_of_times(times ARRAY<TIMESTAMP_NTZ>, window_minutes INT) RETURNS INT RETURN
        aggregate(sequence(1, size(times)), int(get(times, 0) IS NOT NULL), (depth, k) -> IF(
            depth = k AND bigint(get(times, k) - get(times, k - 1)) DIV {MINUTE} BETWEEN 0 AND window_minutes,
            depth + 1, depth))""",
    f"""timed_funnel_depth(events STRING, steps STRING, {_WINDOW_PARAMETER}) RETURNS INT RETURN
        funnel_depth_of_times(funnel_step_times(events, funnel_steps(steps)), window_minutes)""",
    f"""passes_timed_funnel(events STRING, steps STRING, {_WINDOW_PARAMETER}) RETURNS INT RETURN
        int(timed_funnel_depth(events, steps, window_minutes) = array_size(funnel_steps(steps)))""",
    r"""funnel_regex(pattern STRING) RETURNS STRING RETURN concat(
        '(?s)^(?>.*?',
        replace(translate(regexp_replace(pattern, r'[^\w%]', r'\\$0'), '_', '.'), '%', ')(?>.*?'),
        ')')""",
    """passes_sequence_funnel(events STRING, steps STRING) RETURNS INT RETURN
        int(events IS NOT NULL AND events RLIKE funnel_regex(array_join(funnel_steps(steps), '%')))""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the funnel SQL functions and their helpers in the session. ``steps`` is a comma-separated string.

    ``passes_sequence_funnel(events, steps)`` and ``passes_timed_funnel(events, steps [, window_minutes])``
    return 1 or 0; ``timed_funnel_depth(events, steps [, window_minutes])`` returns the number of steps completed.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
