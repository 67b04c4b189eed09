"""Traffic analytics: token and session metrics, visit sessionization, concurrency and bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    stack,
    struct,
    timestamp_seconds,
    when,
)

from funnelmill.functions.ranks import percentile_from_histogram, running_counts
from funnelmill.functions.times import (
    HOUR,
    MINUTE,
    bucket_index,
    epoch_to_date,
    parse_time,
)
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.scaling.frames import union_all, with_column_evaluated_once
from funnelmill.scaling.hot_keys import transform_by_group_size, transform_within_groups
from funnelmill.scaling.numbering import with_running_total
from funnelmill.scaling.sliding import with_trailing_aggregates
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize

VISIT_GAP_SECONDS = 30 * MINUTE


def _span_aggregates() -> list[Column]:
    return [
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        count("*").alias("event_count"),
    ]


def _span_merge_aggregates() -> list[Column]:
    agg_funcs = {"first_s": F.min, "last_s": F.max, "event_count": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def compute_session_spans(events: DataFrame) -> DataFrame:
    """Compute each session's ``first_s``, ``last_s``, ``event_count``, ``duration_seconds`` and start date."""
    derived = {
        "event_dt": epoch_to_date(col("first_s")),
        "duration_seconds": col("last_s") - col("first_s"),
    }
    return events.groupBy(*SESSION_KEYS).agg(*_span_aggregates()).withColumns(derived)


def build_token_catalog(events: DataFrame) -> DataFrame:
    """Compute each token's usage counts, first and last seen times, and session entries, exits and bounces.

    Events are pre-aggregated to one row per session and token before windowing. A typical user's sessions stay in
    one partition, so counting users needs no second shuffle. The sessions of hot keys, such as shared accounts,
    are distributed across partitions.
    """
    session_window = Window.partitionBy(*SESSION_KEYS)
    entry_key = struct("first_s", "event")
    exit_key = struct("last_s", "event")
    session_flags = {
        "sessions": lit(True),
        "entries": entry_key == F.min(entry_key).over(session_window),
        "exits": exit_key == F.max(exit_key).over(session_window),
        "bounces": F.sum("event_count").over(session_window) == 1,
    }

    def aggregate_by_session(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SESSION_KEYS, "event")
            .agg(*_span_aggregates())
            .withColumns(session_flags)
        )

    def aggregate_by_user(sessions: DataFrame) -> DataFrame:
        count_exprs = [count_if(name).alias(name) for name in session_flags]
        return sessions.groupBy("event", "user_id").agg(
            *_span_merge_aggregates(), *count_exprs
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        return aggregate_by_user(
            transform_within_groups(df, SESSION_KEYS, aggregate_by_session)
        )

    return (
        transform_by_group_size(
            events,
            ["user_id"],
            lambda df: aggregate_by_user(aggregate_by_session(df)),
            aggregate_hot_keys,
            gather=True,
        )
        .groupBy("event")
        .agg(
            F.sum("event_count").alias("occurrences"),
            F.sum("sessions").alias("sessions"),
            count_if(col("user_id") != "").alias("users"),
            timestamp_seconds(F.min("first_s")).alias("first_seen"),
            timestamp_seconds(F.max("last_s")).alias("last_seen"),
            *(F.sum(name).alias(name) for name in ("entries", "exits", "bounces")),
        )
    )


def compute_daily_session_metrics(events: DataFrame) -> DataFrame:
    """Compute session, user and bounce counts, and the mean and exact median duration, per session start date.

    Grouping sets count each session once by user and once by duration. The per-user rows are then collapsed
    into one, so each date's window only processes a histogram of durations.
    """
    duration = col("duration_seconds")
    session_count = col("sessions")
    count_exprs = {
        "sessions": count("*"),
        "event_count": F.sum("event_count"),
        "bounces": count_if(col("event_count") == 1),
        "overnight": count_if(
            epoch_to_date(col("last_s")) > epoch_to_date(col("first_s"))
        ),
    }
    grouping_sets = [["event_dt", "user_id"], ["event_dt", "duration_seconds"]]
    return (
        compute_session_spans(events)
        .groupingSets(grouping_sets, "event_dt", "user_id", "duration_seconds")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("event_dt", "duration_seconds")
        .agg(
            count_if(col("user_id") != "").alias("users"),
            *(
                F.sum(when(duration.isNotNull(), col(name))).alias(name)
                for name in count_exprs
            ),
        )
        .withColumns(running_counts(["event_dt"], duration, session_count))
        .groupBy("event_dt")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sessions", "users", "event_count", "bounces", "overnight")
            ),
            (
                F.sum(duration.cast("double") * session_count) / F.sum(session_count)
            ).alias("mean_seconds"),
            percentile_from_histogram(duration, 50).alias("median_seconds"),
        )
    )


def sessionize_visits(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each signed-in user's events into visits, splitting on inactivity longer than ``gap_seconds``.

    Events are pre-aggregated into gap-sized time buckets, since a visit boundary cannot fall within a bucket.
    """

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return df.groupBy(
            *SESSION_KEYS,
            bucket_index(col("epoch_s"), gap_seconds + 1).alias("stretch"),
        ).agg(*_span_aggregates())

    def assign_visit_numbers(spans: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first_s")
        previous_end = F.max("last_s").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_spans = spans.withColumn(
            "opens", col("first_s") - previous_end > gap_seconds
        )
        return flagged_spans.withColumn(
            "visit_no", count_if("opens").over(user_window) + 1
        )

    def aggregate_by_visit(spans: DataFrame) -> DataFrame:
        session_count = count_distinct("session_id").alias("session_ids")
        return spans.groupBy("user_id", "visit_no").agg(
            *_span_merge_aggregates(), session_count
        )

    def sessionize_hot_keys(df: DataFrame) -> DataFrame:
        # A shared account can have any number of concurrent sessions, so reduce to one row per bucket before windowing.
        spans = materialize(aggregate_by_bucket(df))
        buckets = assign_visit_numbers(
            spans.groupBy("user_id", "stretch").agg(*_span_merge_aggregates())
        )
        return aggregate_by_visit(
            spans.join(
                buckets.select("user_id", "stretch", "visit_no"), ["user_id", "stretch"]
            )
        )

    visits = transform_by_group_size(
        filter_signed_in(events),
        ["user_id"],
        lambda df: aggregate_by_visit(assign_visit_numbers(aggregate_by_bucket(df))),
        sessionize_hot_keys,
    )
    return visits.select(
        "user_id",
        "visit_no",
        timestamp_seconds("first_s").alias("first_ts"),
        timestamp_seconds("last_s").alias("last_ts"),
        "event_count",
        "session_ids",
    )


def compute_hourly_concurrency(rollup: DataFrame) -> DataFrame:
    """Compute peak session concurrency, and the second it is first reached, for each hour in which a session starts.

    Each session contributes a +1 delta at its start and a -1 delta after its end, regardless of duration. Deltas
    are summed within each hour, so the global running total only processes one net change per hour.
    """
    start = col("start")
    end = col("end")
    second = col("second")
    spans = with_column_evaluated_once(
        rollup, "start", parse_time(col("session_min_ts"))
    )
    spans = with_column_evaluated_once(spans, "end", parse_time(col("session_max_ts")))
    # A zero delta at the start of the hour accounts for sessions that were already open.
    deltas = stack(
        lit(3),
        start,
        lit(1),
        end + 1,
        lit(-1),
        bucket_index(start, HOUR) * HOUR,
        lit(0),
    )
    hourly_stats = (
        spans.where(start <= end)
        .select(deltas.alias("second", "step"))
        .groupBy("second")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 1).alias("started"))
        .withColumn("hour", bucket_index(second, HOUR))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy(second))
        )
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("started").alias("started"),
            F.max("rise").alias("rise"),
            max_by(second, struct("rise", -second)).alias("peak_s"),
        )
    )
    open_before = col("open_after") - col("change")
    return (
        with_running_total(materialize(hourly_stats), ["hour"], "change", "open_after")
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "started",
            (open_before + col("rise")).alias("peak_open"),
            timestamp_seconds("peak_s").alias("peak_at"),
        )
        .where(col("started") > 0)
    )


def detect_bot_sessions(
    events: DataFrame, min_events: int = 200, min_per_minute: int = 20
) -> DataFrame:
    """Return sessions with at least ``min_events`` events in total, or ``min_per_minute`` in any 60-second window."""
    epoch_s = col("epoch_s")

    def aggregate_by_session(df: DataFrame, event_count: Column) -> DataFrame:
        return df.groupBy(*SESSION_KEYS).agg(
            event_count.alias("event_count"),
            F.max("last_minute").alias("peak_per_minute"),
            count_distinct("event").alias("distinct_events"),
            (F.max(epoch_s) - F.min(epoch_s)).alias("duration_seconds"),
        )

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        session_window = Window.partitionBy(*SESSION_KEYS).orderBy(epoch_s)
        running_count, lagged_count, total_count = (
            count("*").over(
                session_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (0, -MINUTE, Window.unboundedFollowing)
        )
        with_counts = df.withColumns(
            {"last_minute": running_count - lagged_count, "in_all": total_count}
        )
        return aggregate_by_session(
            with_counts.where(col("in_all") >= min(min_events, min_per_minute)),
            count("*"),
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        event_counts = materialize(
            df.groupBy(*SESSION_KEYS, "epoch_s", "event").count()
        )
        counts_per_second = event_counts.groupBy(*SESSION_KEYS, "epoch_s").agg(
            F.sum("count").alias("in_second")
        )
        event_rates = with_trailing_aggregates(
            counts_per_second,
            SESSION_KEYS,
            epoch_s,
            MINUTE - 1,
            sums={"last_minute": col("in_second")},
        )
        return aggregate_by_session(
            union_all([event_counts, event_rates]), F.sum("count")
        )

    sessions = transform_by_group_size(
        events, SESSION_KEYS, aggregate_regular_keys, aggregate_hot_keys
    )
    return sessions.where(
        (col("event_count") >= min_events) | (col("peak_per_minute") >= min_per_minute)
    )
