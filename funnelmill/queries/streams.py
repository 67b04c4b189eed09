"""Streaming queries that replay the archived log lines, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.times import DAY
from funnelmill.operators.rollups import to_timed_rollup
from funnelmill.queries.shop import CART_ADD, CHECKOUT, PAYMENT, PURCHASE_STEPS, table
from funnelmill.sources.scratch import create_work_folder
from funnelmill.streaming import events, visits
from funnelmill.streaming.funnels import StreamingSequenceFunnel, StreamingTimedFunnel
from funnelmill.streaming.landing import MAX_DELAY, StreamingJobFolder
from funnelmill.streaming.replay import StreamingJob, replay
from funnelmill.streaming.rollup import StreamingRollup, start_session_rollup

# A heartbeat this long after the last line advances the watermark past all open windows.
_ALL_CLOSED = MAX_DELAY + DAY


def _replay_raw_lines(
    spark: SparkSession, sf_dir: str, job: StreamingJob, close_after: int = 0
) -> StreamingJobFolder:
    return replay(
        table(spark, sf_dir, "raw_lines"),
        job,
        create_work_folder(spark),
        close_after=close_after,
    )


def stream_fact_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream log lines into the fact table with exactly-once semantics."""
    return events.read_ingested_fact(
        _replay_raw_lines(spark, sf_dir, events.start_fact_ingest)
    )


def stream_dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate on-time events to remove redeliveries."""
    return events.read_deduplicated_events(
        _replay_raw_lines(spark, sf_dir, events.start_dedupe)
    )


def stream_hourly_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time events per hour and token for live monitoring of funnel steps."""
    return events.read_hourly_counts(
        _replay_raw_lines(spark, sf_dir, events.start_hourly_counts)
    )


def stream_session_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the timed rollup incrementally as sessions receive new or late events."""
    return to_timed_rollup(
        StreamingRollup(
            _replay_raw_lines(spark, sf_dir, start_session_rollup).table
        ).read()
    )


def stream_sequence_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the daily sequence funnel, correcting counts as events arrive out of order."""
    funnel = StreamingSequenceFunnel(PURCHASE_STEPS)
    return funnel.read(_replay_raw_lines(spark, sf_dir, funnel.start))


def stream_timed_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the daily 30-minute funnel, retracting conversions invalidated by a later repeat of a step."""
    funnel = StreamingTimedFunnel(PURCHASE_STEPS)
    return funnel.read(_replay_raw_lines(spark, sf_dir, funnel.start))


def stream_gap_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap and emit each visit when its window closes."""
    job = partial(visits.start_visits, payment=PAYMENT)
    return visits.read_visits(_replay_raw_lines(spark, sf_dir, job, _ALL_CLOSED))


def stream_abandonment_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each add-to-cart event not followed by a checkout within 30 minutes."""
    job = partial(visits.start_abandonment_alerts, cart=CART_ADD, checkout=CHECKOUT)
    return visits.read_abandonment_alerts(
        _replay_raw_lines(spark, sf_dir, job, _ALL_CLOSED)
    )
