"""Conversion queries for the shop: conversion drivers, statistical uncertainty and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators import conversion, funnel_statistics, merchandising
from funnelmill.queries.shop import (
    CART_ADD,
    CART_REMOVE,
    CHECKOUT,
    ITEM_VIEW,
    PAYMENT,
    PURCHASE_STEPS,
    SEARCH,
    read_latest_plain_run,
    read_log_events,
    create_data_root,
    read_fact_events,
)


def funnel_experiment_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cart-to-checkout conversion per experiment variant and its lift over control variant A."""
    return conversion.experiment_lift(
        read_log_events(spark, sf_dir), CART_ADD, CHECKOUT, control="A"
    )


def conversion_correlated_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each event's odds ratio for payment among sessions with an add-to-cart."""
    return conversion.compute_event_odds_ratios(
        read_fact_events(spark, sf_dir), CART_ADD, PAYMENT
    )


def conversion_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute paying sessions to the user's channels within a seven-day lookback window."""
    return conversion.attribute_conversions(read_log_events(spark, sf_dir), PAYMENT)


def abandoned_cart_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the abandoned carts, with the payment that recovered each within a week, if any."""
    carts = conversion.find_abandoned_carts(
        read_fact_events(spark, sf_dir), CART_ADD, PAYMENT
    )
    report_store = create_data_root(spark).reports("abandoned_carts")
    report_store.add(carts)
    return report_store.read_added(carts.schema)


def funnel_rate_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute step conversion rates with margins of error clustered by user, to distinguish real change from noise."""
    return funnel_statistics.compute_hop_error_margins(
        read_latest_plain_run(spark, sf_dir), PURCHASE_STEPS
    )


def conversion_change_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the week-over-week conversion change into traffic mix and rate effects per segment."""
    return funnel_statistics.decompose_conversion_change(
        read_log_events(spark, sf_dir), PURCHASE_STEPS, ["platform", "channel"]
    )


def days_to_first_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the days from a user's first add-to-cart to payment, for sizing funnel windows and timing reminders."""
    return funnel_statistics.compute_days_to_convert(
        read_fact_events(spark, sf_dir), CART_ADD, PAYMENT
    )


def cart_value_by_exit_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily cart value by exit step, to rank funnel drop-offs by lost revenue."""
    return merchandising.compute_cart_value_by_depth(
        read_log_events(spark, sf_dir), (CART_ADD, CHECKOUT, PAYMENT), CART_REMOVE
    )


def search_term_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each search term leads to an item view, add-to-cart and payment, to find unsuccessful searches."""
    events = read_log_events(spark, sf_dir)
    return merchandising.compute_search_outcomes(
        events, SEARCH, viewed=ITEM_VIEW, added=CART_ADD, paid=PAYMENT
    )
