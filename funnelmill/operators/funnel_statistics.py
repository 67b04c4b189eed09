"""Funnel statistics: margins of error, rate and mix decomposition, and time to conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    product,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES, Steps, step_list
from funnelmill.functions.times import DAY, bucket_index, epoch_to_date
from funnelmill.operators.event_depths import compute_timed_depths_from_events
from funnelmill.operators.funnel_variants import compute_user_step_times
from funnelmill.operators.funnels import with_sequence_depth
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.scaling.lookups import look_up
from funnelmill.sources.scratch import materialize

Z_SCORE_95 = 1.96

# Days separated by a longer gap, and trailing days with a lower share of users, are attributed to clock skew.
_MAX_GAP_DAYS = 28
_MIN_SHARE_OF_TYPICAL_USERS = 0.05


def compute_hop_error_margins(rollup: DataFrame, steps: Steps) -> DataFrame:
    """Compute the conversion ``rate`` and 95% ``margin`` of error for each sequence funnel hop that has sessions.

    Sessions from the same user are correlated, which reduces the effective sample size. The margin uses the
    delta method for a ratio over independent ``visitors`` (Deng et al., 2018); each signed-out session counts
    as a separate visitor. ``naive_margin`` assumes that sessions are independent.
    """
    depth, rate = col("depth"), col("rate")
    hops = [
        struct(
            lit(step_no).alias("step_no"),
            count_if(depth >= step_no - 1).alias("entered"),
            count_if(depth >= step_no).alias("passed"),
        )
        for step_no in range(2, len(step_list(steps, at_least=2)) + 1)
    ]
    entered, passed, visitors = (
        col(name).cast("double") for name in ("entered", "passed", "visitors")
    )
    # Sum of (passed - rate * entered)^2 over visitors, expanded so it can be computed in a single pass.
    squared_residuals = greatest(
        col("pp") - 2 * rate * col("pe") + rate * rate * col("ee"), lit(0.0)
    )
    return (
        with_sequence_depth(rollup, steps)
        .groupBy("user_id", when(col("user_id") == "", col("session_id")))
        .agg(array(*hops).alias("hops"))
        .select(inline("hops"))
        .where(entered > 0)
        .groupBy("step_no")
        .agg(
            count("*").alias("visitors"),
            F.sum("entered").alias("entered"),
            F.sum("passed").alias("passed"),
            F.sum(passed * passed).alias("pp"),
            F.sum(passed * entered).alias("pe"),
            F.sum(entered * entered).alias("ee"),
        )
        .withColumn("rate", passed / entered)
        .withColumn(
            "margin",
            Z_SCORE_95
            * sqrt(try_divide(visitors, visitors - 1) * squared_residuals)
            / entered,
        )
        .withColumn("naive_margin", Z_SCORE_95 * sqrt(rate * (1 - rate) / entered))
        .drop("pp", "pe", "ee")
    )


def decompose_conversion_change(
    events: DataFrame,
    steps: Steps,
    segments: Sequence[str],
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Decompose the week-over-week change in the timed funnel's conversion rate by segment.

    ``rate_effect`` comes from the change in a segment's conversion rate, and ``mix_effect`` from the change in its
    share of sessions. A week's effects sum to its overall change (Kitagawa, 1955). They are null if no session
    entered the funnel in the previous week. A session takes the date and segment of its earliest event.
    """
    depth = col("depth")
    step_count = len(step_list(steps))
    is_current_week = col("days_ahead") == 0
    earliest = F.min(struct("epoch_s", *segments)).alias("earliest")
    segment_counts = materialize(
        compute_timed_depths_from_events(
            events, steps, window_minutes, further=[earliest]
        )
        .where(depth > 0)
        .select("earliest.*", "depth", explode(lit([0, 7])).alias("days_ahead"))
        .groupBy(
            date_add(trunc(epoch_to_date(col("epoch_s")), "week"), "days_ahead").alias(
                "week_start"
            ),
            *segments,
        )
        .agg(
            count_if(~is_current_week).alias("entered_before"),
            count_if(~is_current_week & (depth == step_count)).alias(
                "converted_before"
            ),
            count_if(is_current_week).alias("entered_after"),
            count_if(is_current_week & (depth == step_count)).alias("converted_after"),
        )
    )
    totals = [
        F.sum(f"entered_{period}").alias(f"all_{period}")
        for period in ("before", "after")
    ]
    weekly_totals = (
        segment_counts.groupBy("week_start").agg(*totals).where("all_after > 0")
    )

    def coalesce_rates(*periods: str) -> Column:
        """Return the conversion rate of the first listed period in which the segment has sessions."""
        return coalesce(
            *(
                try_divide(f"converted_{period}", f"entered_{period}")
                for period in periods
            )
        )

    old_share, new_share = (
        try_divide(f"entered_{period}", f"all_{period}")
        for period in ("before", "after")
    )
    old_rate = coalesce_rates("before", "after")
    new_rate = coalesce_rates("after", "before")
    return look_up(
        segment_counts, weekly_totals, ["week_start"], spread_by=segments
    ).select(
        *segment_counts.columns,
        ((new_rate - old_rate) * (old_share + new_share) / 2).alias("rate_effect"),
        ((new_share - old_share) * (old_rate + new_rate) / 2).alias("mix_effect"),
    )


def get_observation_window(events: DataFrame) -> tuple[int, int]:
    """Return the first and last epoch second covered by the events, ignoring outliers caused by clock skew.

    Days are split into periods at long gaps. The period with the most users is used, minus trailing low-traffic days.
    """
    event_s = col("epoch_s")
    day = bucket_index(col("epoch_s"), DAY).alias("day")
    daily_aggs = [
        count_distinct("user_id").alias("users"),
        F.min(event_s).alias("first_s"),
        F.max(event_s).alias("last_s"),
    ]
    periods = []
    for row in sorted(events.groupBy(day).agg(*daily_aggs).collect()):
        if not periods or row.day - periods[-1][-1].day > _MAX_GAP_DAYS:
            periods.append([])
        periods[-1].append(row)
    if not periods:
        return 0, 0
    main_period = max(periods, key=lambda period: sum(row.users for row in period))
    min_users = (
        _MIN_SHARE_OF_TYPICAL_USERS
        * sum(row.users for row in main_period)
        / len(main_period)
    )
    return main_period[0].first_s, max(
        row.last_s for row in main_period if row.users >= min_users
    )


def compute_days_to_convert(events: DataFrame, entry: str, goal: str) -> DataFrame:
    """Estimate cumulative conversion to ``goal`` by weekly cohort of first ``entry`` and whole days since entry.

    Users who enter late are observed for less time. Treating them as drop-offs would understate conversion, so the
    Kaplan-Meier estimate counts them as at risk (``waiting``) until the end of ``get_observation_window``, then as
    ``censored``. There is one row per day with a conversion or censoring; window functions run only on these rows.

    Entry and goal events outside the observation window have unreliable timestamps. They are counted in
    ``set_aside``, in one row per recorded week with a null ``day_no``.
    """
    first_s, last_s = get_observation_window(events)
    is_observed = col("epoch_s").between(first_s, last_s)
    entry_s = get("times", 0)
    goal_s = get("times", 1)
    by_day_asc = Window.partitionBy("entry_week").orderBy("day_no")
    by_day_desc = Window.partitionBy("entry_week").orderBy(desc("day_no"))
    excluded_counts = (
        filter_signed_in(events.where(col("event").isin(entry, goal) & ~is_observed))
        .groupBy(trunc(epoch_to_date(col("epoch_s")), "week").alias("entry_week"))
        .agg(count("*").alias("set_aside"))
    )
    return (
        compute_user_step_times(events.where(is_observed), [entry, goal])
        .groupBy(
            trunc(epoch_to_date(entry_s), "week").alias("entry_week"),
            bucket_index(coalesce(goal_s, lit(last_s)) - entry_s, DAY)
            .cast("int")
            .alias("day_no"),
        )
        .agg(
            count(goal_s).alias("converted"),
            count_if(goal_s.isNull()).alias("censored"),
        )
        .withColumn(
            "waiting", F.sum(col("converted") + col("censored")).over(by_day_desc)
        )
        .withColumn(
            "converted_share",
            1 - product(1 - col("converted") / col("waiting")).over(by_day_asc),
        )
        .unionByName(excluded_counts, allowMissingColumns=True)
    )
