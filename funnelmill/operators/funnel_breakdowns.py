"""Breakdowns of the standard funnels by day, segment and item, plus drop-off analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    grouping_id,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from funnelmill.functions.ranks import percentile_from_histogram, running_counts
from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    step_list,
    timed_depth,
)
from funnelmill.operators.event_depths import (
    compute_sequence_depths_from_events,
    step_time_aggregates,
    step_time_columns,
    compute_timed_depths_from_events,
)
from funnelmill.operators.funnels import (
    count_funnel,
    funnel_aggregates,
    with_sequence_depth,
    step_column_names,
)
from funnelmill.scaling.frames import union_all
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.scaling.sliding import with_trailing_aggregates
from funnelmill.schema import SESSION_KEYS


def compute_daily_sequence_funnel(rollup: DataFrame, steps: Steps) -> DataFrame:
    """Compute the sequence funnel for each date that has sessions."""
    dated_sessions = rollup.where(col("event_dt").isNotNull())
    return count_funnel(
        with_sequence_depth(dated_sessions, steps),
        len(step_list(steps)),
        by=["event_dt"],
    )


def compute_daily_trend(rollup: DataFrame, steps: Steps) -> DataFrame:
    """Compute the daily sequence funnel with daily and rolling 7-day conversion rates from first to last step."""
    step_columns = step_column_names(len(step_list(steps)))
    entered = col(step_columns[0])
    finished = col(step_columns[-1])
    daily = compute_daily_sequence_funnel(rollup, steps)
    return with_trailing_aggregates(
        daily,
        [],
        unix_date("event_dt"),
        6,
        sums={"entered": entered, "finished": finished},
    ).select(
        *daily.columns,
        try_divide(finished, entered).alias("conversion"),
        try_divide("finished", "entered").alias("conversion_7d"),
    )


def detect_anomalous_days(
    rollup: DataFrame, steps: Steps, baseline_days: int = 14, z_threshold: float = 3.0
) -> DataFrame:
    """Flag anomalies per date and sequence funnel hop, using a binomial z-score against the preceding days' rate."""
    step_columns = step_column_names(len(step_list(steps, at_least=2)))
    hops = [
        struct(
            lit(step_no).alias("step_no"),
            col(from_step).alias("entered"),
            col(to_step).alias("passed"),
        )
        for step_no, (from_step, to_step) in enumerate(
            zip(step_columns, step_columns[1:]), 2
        )
    ]
    daily = compute_daily_sequence_funnel(rollup, steps).select(
        "event_dt", inline(array(*hops))
    )
    entered = col("entered")
    passed = col("passed")
    baseline = col("baseline")
    sums = {"all_entered": entered, "all_passed": passed}
    return (
        with_trailing_aggregates(
            daily, ["step_no"], unix_date("event_dt"), baseline_days, sums=sums
        )
        .withColumn(
            "baseline",
            try_divide(col("all_passed") - passed, col("all_entered") - entered),
        )
        .withColumn(
            "z_score",
            try_divide(
                passed - entered * baseline, sqrt(entered * baseline * (1 - baseline))
            ),
        )
        .withColumn(
            "unusual", (F.round(F.abs("z_score"), 6) > z_threshold).eqNullSafe(True)
        )
        .drop(*sums)
    )


def compute_timed_funnel_by_segment(
    events: DataFrame,
    steps: Steps,
    segments: Sequence[str],
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Compute the timed funnel for every combination of ``segments``; null marks a rolled-up dimension.

    A session belongs to the segment of its earliest event.
    """
    step_count = len(step_list(steps))
    earliest = F.min(struct("epoch_s", *segments)).alias("earliest")
    sessions = compute_timed_depths_from_events(
        events, steps, window_minutes, further=[earliest]
    )
    segment_counts = count_funnel(
        sessions.select("earliest.*", "depth"), step_count, by=segments
    )
    # A cube over empty input has no grand total. A zero-count row forces one without affecting other totals.
    zero_row = events.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("total_events")
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("total_events", *step_column_names(step_count))
    ]
    return (
        union_all([segment_counts, zero_row])
        .cube(*segments)
        .agg(*totals, (grouping_id() == 2 ** len(segments) - 1).alias("overall"))
        .where(col("overall") | (col("total_events") > 0))
        .drop("overall")
    )


def compute_timed_funnel_by_column(
    events: DataFrame,
    steps: Steps,
    group_column: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Compute the timed funnel per non-empty ``group_column`` value, such as an item, which all steps must share."""
    keyed_events = events.where(col(group_column) != "")
    attempts = compute_timed_depths_from_events(
        keyed_events, steps, window_minutes, keys=[*SESSION_KEYS, group_column]
    )
    return count_funnel(attempts, len(step_list(steps)), by=[group_column])


def compute_window_sweep(
    events: DataFrame, steps: Steps, windows: Sequence[int]
) -> DataFrame:
    """Compute the timed funnel for several conversion windows (in minutes) in a single pass over the events."""
    steps = step_list(steps)
    depths = {
        f"depth{index}": timed_depth(step_time_columns(len(steps)), window)
        for index, window in enumerate(windows)
    }
    funnels = [
        struct(
            lit(window).alias("window_minutes"),
            *funnel_aggregates(col(depth), len(steps)),
        )
        for window, depth in zip(windows, depths)
    ]
    sessions = (
        events.groupBy(*SESSION_KEYS)
        .agg(*step_time_aggregates(steps))
        .withColumns(depths)
    )
    return sessions.agg(array(*funnels).alias("funnels")).select(inline("funnels"))


def compute_hop_times(
    events: DataFrame, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Compute each timed funnel hop's drop-off rate, and duration statistics for the sessions that complete it.

    The conversion window bounds the number of distinct durations, so exact percentiles come from a histogram.
    """
    step_count = len(step_list(steps, at_least=2))
    step_times = step_time_columns(step_count)
    depth = col("depth")
    seconds = col("seconds")
    hops = [
        struct(
            lit(step_no).alias("step_no"),
            when(depth >= step_no, end_s - start_s).alias("seconds"),
        )
        for step_no, (start_s, end_s) in enumerate(zip(step_times, step_times[1:]), 2)
    ]
    histogram = (
        compute_timed_depths_from_events(events, steps, window_minutes)
        .select(inline(F.slice(array(*hops), 1, depth)))
        .groupBy("step_no", "seconds")
        .agg(count("*").alias("entered"), count(seconds).alias("passed"))
    )
    all_hops = events.sparkSession.range(2, step_count + 1, 1, 1).select(
        col("id").cast("int").alias("step_no")
    )
    entered = zeroifnull(F.sum("entered"))
    passed = zeroifnull(F.sum("passed"))
    return (
        union_all([histogram, all_hops])
        .withColumns(running_counts(["step_no"], seconds, col("passed")))
        .groupBy("step_no")
        .agg(
            entered.alias("entered"),
            passed.alias("passed"),
            try_divide(entered - passed, entered).alias("drop_rate"),
            try_divide(F.sum(seconds * col("passed")), passed).alias("mean_seconds"),
            percentile_from_histogram(seconds, 50).alias("median_seconds"),
            percentile_from_histogram(seconds, 90).alias("p90_seconds"),
        )
    )


def compare_funnel_rules(
    events: DataFrame, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Count sessions for each combination of sequence depth and timed depth."""
    step_time_aggs = {
        f"time{index}": (F.max, when(col("event") == step, col("epoch_s")))
        for index, step in enumerate(step_list(steps))
    }
    timed_depth_col = timed_depth(
        [col(name) for name in step_time_aggs], window_minutes
    )
    return (
        compute_sequence_depths_from_events(events, steps, **step_time_aggs)
        .groupBy(
            col("depth").alias("sequence_depth"), timed_depth_col.alias("timed_depth")
        )
        .agg(count("*").alias("sessions"))
    )


def find_next_events_at_dropoff(
    events: DataFrame, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Count timed funnel drop-offs by depth and the event after the last completed step (null if there is none)."""
    step_count = len(step_list(steps, at_least=2))
    position = col("position")

    def get_next_event(step: str) -> Column:
        is_last_event = F.max(when(col("event") == step, position)) == F.max(position)
        return when(
            ~is_last_event, max_by("event", when(col("previous") == step, position))
        )

    def aggregate_sessions(ordered: DataFrame) -> DataFrame:
        next_events = array(*map(get_next_event, step_list(steps)[:-1])).alias(
            "followers"
        )
        return compute_timed_depths_from_events(
            ordered, steps, window_minutes, further=[next_events]
        )

    return (
        with_ordered_group_columns(
            events,
            SESSION_KEYS,
            lags={"previous": ("event", 1)},
            then=aggregate_sessions,
        )
        .where(col("depth").between(1, step_count - 1))
        .groupBy("depth", get("followers", col("depth") - 1).alias("next_event"))
        .agg(count("*").alias("sessions"))
        .withColumn(
            "share",
            col("sessions") / F.sum("sessions").over(Window.partitionBy("depth")),
        )
    )
