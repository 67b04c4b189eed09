"""Streaming queries that emit after a period of inactivity: closed visits and cart abandonment alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    explode,
    session_window,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES, hop_seconds_range
from funnelmill.operators.traffic import VISIT_GAP_SECONDS
from funnelmill.schema import SESSION_KEYS
from funnelmill.settings import overridden
from funnelmill.streaming.landing import (
    MAX_DELAY,
    StreamingJobFolder,
    get_watermarked_events,
)

# Without this map-side merge, every event of a shared account (a hot key) would be shuffled to a single task.
_MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_visits(
    lines: DataFrame,
    target: StreamingJobFolder,
    payment: str,
    gap_seconds: int = VISIT_GAP_SECONDS,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Append each signed-in user's visit once no event within the watermark can extend it or merge it with another."""
    visits = (
        get_watermarked_events(lines, max_delay, wanted=col("user_id") != "")
        .groupBy("user_id", session_window("ts", f"{gap_seconds} seconds"))
        .agg(
            timestamp_seconds(F.min("epoch_s")).alias("first_ts"),
            timestamp_seconds(F.max("epoch_s")).alias("last_ts"),
            count("epoch_s").alias("event_count"),
            F.max(col("event") == payment).alias("paid"),
        )
        .where(col("event_count") > 0)
        .drop("session_window")
    )
    with overridden(lines.sparkSession, _MERGE_BEFORE_SHUFFLE_CONF):
        return [target.append(visits)]


def read_visits(target: StreamingJobFolder) -> DataFrame:
    """Read the visits that have closed so far."""
    return target.read_appended(
        "user_id string, first_ts timestamp, last_ts timestamp, event_count bigint, paid boolean"
    )


def start_abandonment_alerts(
    lines: DataFrame,
    target: StreamingJobFolder,
    cart: str,
    checkout: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Append an alert for each cart addition whose conversion window expires without a checkout in the same session.

    The sliding windows overlap so that each addition falls in one that also contains all its candidate checkouts.
    Windows store sets of epoch seconds, so state size is bounded by the window length regardless of event volume.
    """
    min_gap, max_gap = hop_seconds_range(window_minutes)
    slide = max_gap - min_gap
    epoch_s, token = col("epoch_s"), col("event")
    owned_range_start = unix_seconds("window.start") - min_gap

    def is_abandoned(added_s: Column) -> Column:
        has_checkout = exists(
            "checkouts",
            lambda checkout_s: (checkout_s - added_s).between(min_gap, max_gap),
        )
        return (
            added_s.between(owned_range_start, owned_range_start + slide - 1)
            & ~has_checkout
        )

    alerts = (
        get_watermarked_events(lines, max_delay, wanted=token.isin(cart, checkout))
        .groupBy(
            *SESSION_KEYS, window("ts", f"{2 * slide} seconds", f"{slide} seconds")
        )
        .agg(
            collect_set(when(token == cart, epoch_s)).alias("additions"),
            collect_set(when(token == checkout, epoch_s)).alias("checkouts"),
        )
        .select(
            *SESSION_KEYS, explode(F.filter("additions", is_abandoned)).alias("added_s")
        )
        .select(
            *SESSION_KEYS,
            timestamp_seconds("added_s").alias("added_at"),
            timestamp_seconds(col("added_s") + max_gap + 1).alias("due_at"),
        )
    )
    return [target.append(alerts)]


def read_abandonment_alerts(target: StreamingJobFolder) -> DataFrame:
    """Read the cart abandonment alerts emitted so far."""
    return target.read_appended(
        "user_id string, session_id string, added_at timestamp, due_at timestamp"
    )
