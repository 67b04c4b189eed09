"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators import approximate
from funnelmill.queries.shop import (
    PURCHASE_STEPS,
    read_latest_plain_run,
    create_data_root,
    read_fact_events,
)

SAMPLE_ONE_IN = 10


def approx_funnel_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per funnel step by day, week and month by merging stored daily sketches."""
    sketches = approximate.daily_user_sketches(
        read_latest_plain_run(spark, sf_dir), PURCHASE_STEPS
    )
    sketch_table = create_data_root(spark).reports("user_sketches")
    sketch_table.add(sketches)
    return approximate.estimate_users_per_period(
        sketch_table.read_added(sketches.schema)
    )


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of the 30 most frequent events."""
    return approximate.estimate_audience_overlap(read_fact_events(spark, sf_dir))


def approx_session_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of session duration and event count."""
    return approximate.session_quantiles(read_fact_events(spark, sf_dir))


def approx_frequent_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find event trigrams that account for at least 0.5% of all trigrams."""
    return approximate.find_frequent_trigrams(read_fact_events(spark, sf_dir))


def sampled_funnel_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a 10% session sample as a separate plain run and estimate the purchase funnel from it."""
    sample_table = create_data_root(spark).plain
    sample = approximate.sample_sessions(
        read_latest_plain_run(spark, sf_dir), SAMPLE_ONE_IN
    )
    sample_table.write(sample_table.new_run_id(), sample.drop("run_id"))
    return approximate.estimate_funnel(
        sample_table.read(), PURCHASE_STEPS, SAMPLE_ONE_IN
    )
