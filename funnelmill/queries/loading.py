"""Batch queries that load log lines into the fact table and rollups and generate funnel reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from funnelmill.operators import log_quality
from funnelmill.operators.funnels import count_funnel
from funnelmill.operators.parsing import (
    events_of_lines,
    parse_lines,
    filter_rejected,
    typed_events_to_lines,
)
from funnelmill.operators.pieces import (
    compute_sequence_depths_from_pieces,
    compute_timed_depths_from_pieces,
)
from funnelmill.operators.rollups import PLAIN, TIMED
from funnelmill.plans.full_run import FullRun
from funnelmill.plans.loads import (
    load_fact,
    load_fact_lines,
    load_plain_rollup,
    load_timed_rollup,
)
from funnelmill.plans.reports import report_sequence_funnel, report_timed_funnel
from funnelmill.queries.shop import (
    CART_ADD,
    PAYMENT,
    PURCHASE_STEPS,
    read_log_events,
    create_data_root,
    table,
)
from funnelmill.scaling.frames import union_all
from funnelmill.schema import EVENT_COLUMNS
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.logs import read_log_lines, write_log_files, write_log_parts
from funnelmill.sources.scratch import materialize, create_work_folder

ALL_LOGS = "logs/*/part-*"
REPORT_DAYS = ("2024-02-27", "2024-03-15")


def _create_root_with_logs(spark: SparkSession, sf_dir: str) -> DataRoot:
    """Create a data root and write the archived lines to it as plain-text and gzip log files."""
    root = create_data_root(spark)
    write_log_parts(table(spark, sf_dir, "raw_lines"), root.folder / "logs")
    return root


def parse_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid log lines into typed event columns, with the source file name and line number."""
    return read_log_events(spark, sf_dir).select(
        "file_name",
        "line_no",
        "user_id",
        "session_id",
        timestamp_seconds("epoch_s").alias("ts"),
        (col("epoch_s") * 1000).alias("epoch_ms"),
        "category",
        "action",
        "event_name",
        "event",
    )


def parse_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected lines with the rejection reason, so that they can be repaired and replayed."""
    parsed = parse_lines(table(spark, sf_dir, "raw_lines"))
    rejected = filter_rejected(parsed).select(
        "file_name", "line_no", "reason", "field_count", "line"
    )
    quarantine = create_data_root(spark).quarantine("lines")
    quarantine.add(rejected)
    return quarantine.read_added(rejected.schema)


def strict_load_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the files that pass strict validation and return each file's status and first fatal error."""
    lines = table(spark, sf_dir, "raw_lines")
    validation_results = materialize(log_quality.validate_files_for_strict_load(lines))
    loadable_lines = lines.join(
        validation_results.where("loadable"), "file_name", "left_semi"
    )
    load_fact_lines(create_data_root(spark), loadable_lines, strict=True)
    return validation_results


def file_pattern_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize volume and data quality for each compressed log file from March 2024."""
    folder = create_work_folder(spark)
    pattern = "logs/2024-03-*/*.gz"
    write_log_files(table(spark, sf_dir, "raw_lines"), folder)
    return log_quality.summarize_file_quality(
        read_log_lines(folder, pattern, must_match=False)
    )


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile arrival delays by event date to determine how many days a load must reprocess."""
    return log_quality.compute_arrival_delays(table(spark, sf_dir, "raw_lines"))


def fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log files into an empty fact table and read it back."""
    root = _create_root_with_logs(spark, sf_dir)
    load_fact(root, ALL_LOGS)
    return root.read_fact()


def session_rollup_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the log files into a plain rollup run and read it back."""
    root = _create_root_with_logs(spark, sf_dir)
    return root.plain.read(load_plain_rollup(root, ALL_LOGS))


def session_rollup_timed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the log files into a timed rollup run and read it back."""
    root = _create_root_with_logs(spark, sf_dir)
    return root.timed.read(load_timed_rollup(root, ALL_LOGS))


def raw_to_sequence_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log files into a plain rollup run and generate the purchase funnel CSV report."""
    root = _create_root_with_logs(spark, sf_dir)
    return report_sequence_funnel(
        root, *REPORT_DAYS, PURCHASE_STEPS, load_plain_rollup(root, ALL_LOGS)
    ).rows


def raw_to_timed_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log files into a timed rollup run and generate the 30-minute purchase funnel CSV report."""
    root = _create_root_with_logs(spark, sf_dir)
    return report_timed_funnel(
        root, *REPORT_DAYS, PURCHASE_STEPS, load_timed_rollup(root, ALL_LOGS)
    ).rows


def full_run_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the batch pipeline, stopping and resuming after the first rollup, and return its control totals."""
    root = _create_root_with_logs(spark, sf_dir)
    run = FullRun(root, ALL_LOGS, root.plain.new_run_id(), steps=(CART_ADD, PAYMENT))
    run.advance(stop_after="plain_rollup")
    return run.finish().rows


def typed_events_funnels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert a typed event table to log lines, build the rollups, and compute sequence and timed funnels."""
    events = events_of_lines(
        typed_events_to_lines(table(spark, sf_dir, "events"), "web", "evt")
    )
    events = materialize(events.select(*EVENT_COLUMNS))
    steps = ("web:evt:view", "web:evt:click", "web:evt:purchase")
    plain_chunks, timed_chunks = (
        materialize(rollup_format.in_pieces(events)) for rollup_format in (PLAIN, TIMED)
    )
    depths = {
        "sequence": compute_sequence_depths_from_pieces(plain_chunks, steps),
        "timed_30": compute_timed_depths_from_pieces(
            timed_chunks, steps, window_minutes=30
        ),
        "timed_720": compute_timed_depths_from_pieces(
            timed_chunks, steps, window_minutes=720
        ),
    }
    funnels = {
        name: count_funnel(sessions, len(steps)) for name, sessions in depths.items()
    }
    return union_all(
        [
            funnel.select(lit(name).alias("funnel"), "*")
            for name, funnel in funnels.items()
        ]
    )
