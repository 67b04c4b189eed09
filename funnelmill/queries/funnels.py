"""Funnel reports, breakdowns and variants for the shop dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelmill.functions.sql import register_sql_functions
from funnelmill.operators import audience, funnel_breakdowns, funnel_variants
from funnelmill.operators.funnels import compute_timed_step_flags
from funnelmill.operators.step_lint import lint_steps
from funnelmill.plans import reports
from funnelmill.plans.rollup_upkeep import backfill_typed_rollup
from funnelmill.queries.shop import (
    CART_REMOVE,
    CHECKOUT,
    PAYMENT,
    PURCHASE_STEPS,
    read_latest_plain_run,
    read_latest_timed_run,
    read_log_events,
    create_data_root,
    read_fact_events,
    table,
)
from funnelmill.scaling.frames import union_all
from funnelmill.sources.scratch import materialize
from funnelmill.streaming.replay import replay
from funnelmill.streaming.rollup import StreamingRollup, start_session_rollup

REPORT_DAYS = ("2024-01-10", "2024-02-22")
NAMED_REPORT_DAYS = ("2024-02-12", "2024-03-10")
CHECKOUT_STEPS = (
    CHECKOUT,
    "checkout:enter:address",
    "checkout:choose:shipping",
    PAYMENT,
)
SETBACKS = (CART_REMOVE, "order:pay:error")
FLAGS_VIEW = "timed_funnel_flags"

_WEEKLY_CONVERSION = """
SELECT 'sequence' AS funnel, trunc(event_dt, 'week') AS week_start, count(*) AS sessions,
       sum(passes_sequence_funnel(events, :steps)) AS converted
FROM plain_sessions GROUP BY ALL
UNION ALL
SELECT 'timed', trunc(event_dt, 'week'), count(*), sum(passes_timed_funnel(events, :steps))
FROM timed_sessions GROUP BY ALL"""


def sequence_funnel_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the purchase funnel CSV report from the latest stored plain run."""
    root = create_data_root(spark)
    root.plain.write_runs(table(spark, sf_dir, "rollup_plain"))
    return reports.report_sequence_funnel(root, *REPORT_DAYS, PURCHASE_STEPS).rows


def timed_funnel_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the 30-minute purchase funnel CSV report from the latest stored timed run."""
    root = create_data_root(spark)
    root.timed.write_runs(table(spark, sf_dir, "rollup_timed"))
    return reports.report_timed_funnel(root, *REPORT_DAYS, PURCHASE_STEPS).rows


def named_rollup_funnels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate sequence and timed purchase funnel CSV reports from both a backfilled and a streaming rollup."""
    root = create_data_root(spark)
    backfill_typed_rollup(root, table(spark, sf_dir, "fact_events"))
    live_folder = replay(
        table(spark, sf_dir, "raw_lines"),
        start_session_rollup,
        root.folder / "streams/live",
    ).table
    StreamingRollup(live_folder).compact()
    report_fns = {
        "sequence": reports.report_sequence_funnel,
        "timed": reports.report_timed_funnel,
    }
    report_dfs = {
        (name, funnel_type): report_fn(
            root, *NAMED_REPORT_DAYS, ",".join(PURCHASE_STEPS), rollup=folder
        ).rows
        for name, folder in {"backfill": root.typed.folder, "live": live_folder}.items()
        for funnel_type, report_fn in report_fns.items()
    }
    return union_all(
        [
            df.select(
                lit(name).alias("rollup_name"), lit(funnel_type).alias("funnel"), "*"
            )
            for (name, funnel_type), df in report_dfs.items()
        ]
    )


def sequence_funnel_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sequence funnel for each analyst request."""
    requests = table(spark, sf_dir, "funnel_requests")
    rollups = table(spark, sf_dir, "rollup_plain")
    return reports.report_sequence_requests(
        create_data_root(spark), requests, rollups
    ).rows


def timed_funnel_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the timed funnel for each analyst request."""
    requests = table(spark, sf_dir, "funnel_requests")
    rollups = table(spark, sf_dir, "rollup_timed")
    return reports.report_timed_requests(
        create_data_root(spark), requests, rollups
    ).rows


def funnel_step_lint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check requested steps against observed event tokens to detect typos and overly broad patterns."""
    return lint_steps(
        table(spark, sf_dir, "funnel_requests"), table(spark, sf_dir, "fact_events")
    )


def timed_funnel_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The steps that each stored session passed, also offered to SQL as the view ``timed_funnel_flags``."""
    flags = compute_timed_step_flags(
        read_latest_timed_run(spark, sf_dir), PURCHASE_STEPS
    )
    flags.createOrReplaceTempView(FLAGS_VIEW)
    return flags


def weekly_conversion_in_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count converted sessions per week for the sequence and timed purchase funnels using Spark SQL."""
    register_sql_functions(spark)
    read_latest_plain_run(spark, sf_dir).createOrReplaceTempView("plain_sessions")
    read_latest_timed_run(spark, sf_dir).createOrReplaceTempView("timed_sessions")
    return spark.sql(_WEEKLY_CONVERSION, {"steps": ",".join(PURCHASE_STEPS)})


def funnel_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sequence funnel per day, with daily and rolling seven-day conversion rates."""
    return funnel_breakdowns.compute_daily_trend(
        read_latest_plain_run(spark, sf_dir), PURCHASE_STEPS
    )


def funnel_anomaly_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days with an anomalous step conversion rate, such as during a payment outage."""
    return funnel_breakdowns.detect_anomalous_days(
        read_latest_plain_run(spark, sf_dir), PURCHASE_STEPS
    )


def funnel_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the timed funnel by platform and channel, with subtotals and a grand total."""
    events = read_log_events(spark, sf_dir)
    return funnel_breakdowns.compute_timed_funnel_by_segment(
        events, PURCHASE_STEPS, ["platform", "channel"]
    )


def funnel_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the timed funnel per item, so that all steps refer to the same item."""
    return funnel_breakdowns.compute_timed_funnel_by_column(
        read_log_events(spark, sf_dir), PURCHASE_STEPS, "item"
    )


def funnel_dropoff_and_hop_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drop-off rate and time to convert between steps of the timed funnel."""
    return funnel_breakdowns.compute_hop_times(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS
    )


def timed_funnel_window_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the timed funnel for conversion windows from under a minute to 12 hours, to help tune the window."""
    return funnel_breakdowns.compute_window_sweep(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS, (0, 1, 5, 15, 30, 60, 720)
    )


def funnel_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare funnel depth under the sequence and timed rules to explain why the reports differ."""
    return funnel_breakdowns.compare_funnel_rules(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS
    )


def funnel_dropoff_next_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the events that immediately follow drop-off from the timed funnel."""
    return funnel_breakdowns.find_next_events_at_dropoff(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS
    )


def funnel_total_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions in which any attempt completes the steps within 30 minutes in total."""
    return funnel_variants.compute_total_window_funnel(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS, 1800
    )


def funnel_any_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions that complete the steps in any order within 30 minutes, to show what an ordered funnel misses."""
    return funnel_variants.compute_any_order_funnel(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS, 1800
    )


def funnel_consecutive_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions that complete the checkout steps with no other events in between."""
    return funnel_variants.compute_consecutive_funnel(
        read_fact_events(spark, sf_dir), CHECKOUT_STEPS
    )


def funnel_with_exclusions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions that complete the steps with no cart removal or failed payment in between."""
    return funnel_variants.compute_funnel_with_exclusions(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS, SETBACKS
    )


def user_funnel_across_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a user-level funnel across sessions with a seven-day conversion window."""
    return funnel_variants.compute_user_funnel(
        read_fact_events(spark, sf_dir), PURCHASE_STEPS
    )


def person_funnel_across_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a seven-day person-level funnel across user IDs and devices, including signed-out activity.

    Counts are grouped by each person's number of ``user_ids`` to expose identities over-merged by shared devices.
    """
    events = read_log_events(spark, sf_dir)
    step_events = events.where(col("event").isin(*PURCHASE_STEPS))
    person_events = materialize(
        audience.resolve_person_ids(step_events, audience.device_groups(events))
    )
    return funnel_variants.compute_user_funnel(
        person_events, PURCHASE_STEPS, by=["user_ids"]
    )
