"""Event-level streaming jobs: fact table ingestion, deduplication and hourly counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.times import epoch_to_date
from funnelmill.operators.parsing import filter_accepted, parse_lines, to_fact_rows
from funnelmill.schema import FACT_SCHEMA
from funnelmill.sources.runs import RunStore
from funnelmill.streaming.batches import CompactedBatchStore, store_batch
from funnelmill.streaming.landing import (
    MAX_DELAY,
    StreamingJobFolder,
    is_heartbeat,
    parse_lines_with_delay_check,
    get_watermarked_events,
)

_DEDUP_KEY_COLUMNS = ("event_id", "user_id", "session_id", "event_ts", "event")
_DEDUPED_SCHEMA = "event_id string, user_id string, session_id string, event_ts string, event string, event_dt date"
_HOURLY_SCHEMA = (
    "hour_start timestamp, event string, event_count bigint, anonymous_count bigint"
)


def start_fact_ingest(
    lines: DataFrame, target: StreamingJobFolder
) -> list[StreamingQuery]:
    """Append every valid line to a fact table exactly once, no matter how late it arrives.

    Rebalancing writes a few well-sized files per date partition and batch, instead of one per task.
    """
    parsed_df = parse_lines(lines)
    fact_df = to_fact_rows(filter_accepted(parsed_df)).hint("rebalance", "event_dt")
    return [target.append(fact_df, "event_dt"), target.set_aside(parsed_df)]


def read_ingested_fact(target: StreamingJobFolder) -> DataFrame:
    """Read the fact rows from all committed batches."""
    return target.read_appended(FACT_SCHEMA)


def start_dedupe(
    lines: DataFrame, target: StreamingJobFolder, max_delay: int = MAX_DELAY
) -> list[StreamingQuery]:
    """Deduplicate on-time events, appending each when first seen. State expires once no duplicate can be on time.

    ``dropDuplicates`` would shuffle every duplicate to one task, and a tracker stuck in a retry loop sends any number.
    An aggregation combines them before the shuffle. An event is new if it has appeared in only one batch so far.
    """
    new_events = (
        get_watermarked_events(lines, max_delay)
        .where(~is_heartbeat())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_DEDUP_KEY_COLUMNS, "ts")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(
            *_DEDUP_KEY_COLUMNS, epoch_to_date(unix_seconds("ts")).alias("event_dt")
        )
    )
    dedup_query = target.on_change(
        new_events, partial(store_batch, RunStore(target.table))
    )
    return [
        dedup_query,
        target.set_aside(parse_lines_with_delay_check(lines, max_delay)),
    ]


def read_deduplicated_events(target: StreamingJobFolder) -> DataFrame:
    """Read the deduplicated events from all committed batches."""
    return RunStore(target.table).read_added(_DEDUPED_SCHEMA)


def start_hourly_counts(
    lines: DataFrame, target: StreamingJobFolder, max_delay: int = MAX_DELAY
) -> list[StreamingQuery]:
    """Count on-time events per hour and token. Each batch writes its updated counts, so open windows are included."""
    counts = (
        get_watermarked_events(lines, max_delay)
        .where(~is_heartbeat())
        .groupBy(window("ts", "1 hour"), "event")
        .agg(
            count("*").alias("event_count"),
            count_if(col("user_id") == "").alias("anonymous_count"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "event",
            "event_count",
            "anonymous_count",
        )
    )
    count_store = _get_hourly_count_store(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(count_store.batches, batch_df, batch_id)
        count_store.snapshot_if_due(batch_id)

    return [
        target.on_change(counts, write_batch),
        target.set_aside(parse_lines_with_delay_check(lines, max_delay)),
    ]


def read_hourly_counts(target: StreamingJobFolder) -> DataFrame:
    """Read the current hourly counts."""
    return _get_latest_counts(_get_hourly_count_store(target).read())


def _get_hourly_count_store(target: StreamingJobFolder) -> CompactedBatchStore:
    return CompactedBatchStore(target.table, _HOURLY_SCHEMA, _get_latest_counts)


def _get_latest_counts(updates_df: DataFrame) -> DataFrame:
    """Return the latest counts per hour and event. Counts never decrease, so the maximum is the latest value."""
    max_exprs = [F.max(name).alias(name) for name in ("event_count", "anonymous_count")]
    return updates_df.groupBy("hour_start", "event").agg(*max_exprs)
