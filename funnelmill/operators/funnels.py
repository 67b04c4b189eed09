"""Sequence and timed funnels with steps chosen at runtime. See ``functions.steps`` for the matching rules.

A funnel is one row: ``total_events``, which counts *sessions*, then ``funnel_step1`` to ``funnel_stepN``,
the number of sessions that pass each step. With no sessions, the total is 0 and the step counts are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, when

from funnelmill.functions.event_lists import latest_time
from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    sequence_depth,
    step_list,
    timed_depth,
)
from funnelmill.functions.times import DateRange
from funnelmill.operators.rollups import rollup_items, may_have_token, rollup_tokens
from funnelmill.schema import SESSION_KEYS


def step_column_names(step_count: int) -> list[str]:
    """Return the names of a funnel's step columns."""
    return [f"funnel_step{step_no}" for step_no in range(1, step_count + 1)]


def funnel_aggregates(depth: Column, step_count: int) -> list[Column]:
    """Build the aggregate expressions for a funnel's total and per-step counts from ``depth``."""
    step_totals = [
        F.sum((depth > index).cast("int")).alias(name)
        for index, name in enumerate(step_column_names(step_count))
    ]
    return [count("*").alias("total_events"), *step_totals]


def count_funnel(
    depths: DataFrame, step_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows with a ``depth`` column into funnel counts, optionally grouped by the ``by`` columns."""
    return depths.groupBy(*by).agg(*funnel_aggregates(col("depth"), step_count))


def with_sequence_depth(rollup: DataFrame, steps: Steps) -> DataFrame:
    """Add each session's sequence funnel ``depth`` to a plain or typed rollup."""
    return rollup.withColumn(
        "depth", sequence_depth(rollup_tokens(rollup), step_list(steps))
    )


def with_timed_depth(
    rollup: DataFrame, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Add each session's timed funnel ``depth`` to a timed or typed rollup."""
    steps = step_list(steps)
    times = [col("_times")[index] for index in range(len(steps))]
    # A session without the first step has depth 0, so skip decoding its event list.
    items = when(may_have_token(rollup, steps[0]), rollup_items(rollup, only=steps))
    return (
        rollup.withColumn("_items", items)
        .withColumn(
            "_times", array(*(latest_time(col("_items"), step) for step in steps))
        )
        .withColumn("depth", timed_depth(times, window_minutes))
        .drop("_items", "_times")
    )


def _filter_by_date_range(rollup: DataFrame, dates: DateRange | None) -> DataFrame:
    return rollup.where(dates.covers(col("event_dt"))) if dates else rollup


def sequence_funnel(
    rollup: DataFrame, steps: Steps, dates: DateRange | None = None
) -> DataFrame:
    """Compute the sequence funnel for sessions that start within ``dates``."""
    return count_funnel(
        with_sequence_depth(_filter_by_date_range(rollup, dates), steps),
        len(step_list(steps)),
    )


def timed_funnel(
    rollup: DataFrame,
    steps: Steps,
    dates: DateRange | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Compute the timed funnel for sessions that start within ``dates``."""
    return count_funnel(
        with_timed_depth(_filter_by_date_range(rollup, dates), steps, window_minutes),
        len(step_list(steps)),
    )


def compute_timed_step_flags(
    rollup: DataFrame, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Return one row per session with a 0/1 flag for each timed funnel step and their sum as ``depth``."""
    step_columns = step_column_names(len(step_list(steps)))
    flags = [
        (col("depth") > index).cast("int").alias(name)
        for index, name in enumerate(step_columns)
    ]
    return with_timed_depth(rollup, steps, window_minutes).select(
        *SESSION_KEYS, "event_dt", *flags, "depth"
    )
