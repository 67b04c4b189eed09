"""Navigation, traffic and audience queries for the shop."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators import audience, chains, discovery, paths, traffic
from funnelmill.queries.shop import (
    CART_ADD,
    PAYMENT,
    read_latest_timed_run,
    read_log_events,
    read_fact_events,
)


def event_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute transition probabilities and time gaps between consecutive events, for flow diagrams."""
    return paths.compute_transitions(read_fact_events(spark, sf_dir))


def top_session_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most common full session paths."""
    return paths.find_top_paths(read_fact_events(spark, sf_dir))


def paths_before_cart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the three-event paths preceding a session's first add-to-cart, and how often each leads to payment."""
    return paths.count_paths_to_target(
        read_fact_events(spark, sf_dir), CART_ADD, PAYMENT
    )


def event_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every event token usable as a funnel step, with its reach and when it was first and last seen."""
    return traffic.build_token_catalog(read_fact_events(spark, sf_dir))


def daily_session_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sessions, users, bounces and session duration per day."""
    return traffic.compute_daily_session_metrics(read_fact_events(spark, sf_dir))


def resessionize_by_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's events by a 30-minute inactivity gap, for trackers with stale or unstable session ids."""
    return traffic.sessionize_visits(read_fact_events(spark, sf_dir))


def concurrent_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.compute_hourly_concurrency(read_latest_timed_run(spark, sf_dir))


def robot_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect likely bot sessions by event count or rate. These sessions distort funnels and inflate rollups."""
    return traffic.detect_bot_sessions(read_fact_events(spark, sf_dir))


def retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group users into cohorts by first active week and count returning and paying users in each later week."""
    return audience.weekly_retention(read_fact_events(spark, sf_dir), PAYMENT)


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active user counts, plus new users, per day."""
    return audience.active_users(read_fact_events(spark, sf_dir))


def identity_stitching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group user ids linked by shared devices so that funnels can count people."""
    return audience.stitch_identities(read_log_events(spark, sf_dir))


def frequent_funnel_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine candidate funnels: all sequences of two to five steps that occur in at least 3% of sessions."""
    return discovery.mine_frequent_funnels(read_fact_events(spark, sf_dir))


def conversion_probability_by_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability of eventually reaching payment from each event."""
    return chains.goal_probabilities(read_fact_events(spark, sf_dir), PAYMENT)


def channel_removal_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drop in conversion probability when each channel is removed from user journeys."""
    return chains.channel_removal_effects(read_log_events(spark, sf_dir), PAYMENT)


def page_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank pages by their long-run visit probability in the navigation graph."""
    return chains.page_ranks(read_log_events(spark, sf_dir))
