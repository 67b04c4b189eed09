"""Maintenance of the stored fact table and rollup runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, substring, when

from funnelmill.functions.times import DATE_LENGTH, DateRange
from funnelmill.operators import rollup_upkeep
from funnelmill.operators.rollups import explode_events, build_step_index
from funnelmill.plans.fact_upkeep import (
    compact_fact,
    merge_into_fact,
    replay_quarantine,
)
from funnelmill.plans.loads import load_fact_lines
from funnelmill.plans.retention import erase_users, expire_dates, read_token_history
from funnelmill.plans.rollup_upkeep import (
    backfill_typed_rollup,
    list_files_by_start_hour,
    import_legacy_runs,
    restore_runs,
    upsert_timed_rollup,
)
from funnelmill.queries.shop import read_latest_timed_run, create_data_root, table
from funnelmill.scaling.frames import union_all
from funnelmill.scaling.numbering import with_global_position
from funnelmill.schema import EVENT_DEDUP_KEYS, ROLLUP_COLUMNS, SESSION_KEYS
from funnelmill.sources.changeovers import RowCountError
from funnelmill.sources.dated import append_by_date, write_by_date
from funnelmill.sources.files import TemporaryFolder
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.legacy import write_legacy_runs
from funnelmill.sources.rollup_runs import SESSION_START_SORT_COLUMNS
from funnelmill.sources.scratch import create_work_folder

FIRST_KEPT_DAY = "2024-01-22"


def _create_root_with_fact(spark: SparkSession, sf_dir: str) -> DataRoot:
    """Create a data root and restore the archived fact table into it."""
    root = create_data_root(spark)
    write_by_date(table(spark, sf_dir, "fact_events"), root.fact)
    return root


def fact_reload_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the date partitions of an incomplete load from the log lines and return the full fact table."""
    root = _create_root_with_fact(spark, sf_dir)
    load_fact_lines(
        root,
        table(spark, sf_dir, "raw_lines"),
        dates=DateRange.parse("2024-02-26", "2024-03-17"),
    )
    return root.read_fact()


def fact_merge_late(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new, late and redelivered lines into the fact table without adding duplicates, and return the table."""
    root = _create_root_with_fact(spark, sf_dir)
    merge_into_fact(root, table(spark, sf_dir, "raw_lines"))
    return root.read_fact()


def fact_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a fact table loaded in three batches per day and return row and file counts per date."""
    root = create_data_root(spark)
    fact_df = table(spark, sf_dir, "fact_events")
    hour = substring("event_ts", DATE_LENGTH + 2, 2)
    load_batch = (
        when(hour < "12", "noon").when(hour < "18", "evening").otherwise("midnight")
    )
    for batch_name in ("noon", "evening", "midnight"):
        append_by_date(fact_df.where(load_batch == batch_name), root.fact)
    file_counts = compact_fact(root)
    row_counts = (
        root.read_fact().groupBy(*fact_df.columns).agg(count("*").alias("row_count"))
    )
    return (
        union_all([row_counts, file_counts])
        .groupBy("event_dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("row_count").alias("distinct_rows"),
            F.max("files_before").alias("files_before"),
            F.max("files_after").alias("files_after"),
        )
    )


def fact_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire old partitions in a copy of the fact table and return daily token counts for its full history."""
    root = _create_root_with_fact(spark, sf_dir)
    with TemporaryFolder(root.folder) as retired_folder:
        expire_dates(root, FIRST_KEPT_DAY, retired_folder)
    return read_token_history(root)


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the logs, replay lines rejected only for their timestamp format, and return each quarantined line's status."""
    root = create_data_root(spark)
    raw_lines = table(spark, sf_dir, "raw_lines")
    load_fact_lines(root, raw_lines)
    replay_results = replay_quarantine(root)
    if (
        root.read_fact().count() + root.quarantine("fact").read_lines().count()
        != raw_lines.count()
    ):
        raise RowCountError(
            "the fact table and its quarantine do not hold every line once"
        )
    return replay_results.select(
        "file_name", "line_no", "status", "event_dt", *EVENT_DEDUP_KEYS
    )


def user_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply user erasure requests to copies of the fact table and all rollups, and return a per-partition report."""
    root = _create_root_with_fact(spark, sf_dir)
    root.plain.write_runs(table(spark, sf_dir, "rollup_plain"))
    root.timed.write_runs(table(spark, sf_dir, "rollup_timed"))
    write_legacy_runs(table(spark, sf_dir, "rollup_legacy"), root.legacy)
    with TemporaryFolder(root.folder) as retired_folder:
        return erase_users(
            root, table(spark, sf_dir, "erasure_requests"), retired_folder
        )


def rollup_range_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each timed run with a file size of 1% of its rows (minimum 100) and list the files by session start hour."""
    runs = create_data_root(spark).timed
    archive_df = table(spark, sf_dir, "rollup_timed")
    for run_id, row_count in archive_df.groupBy("run_id").count().collect():
        runs.write(
            run_id,
            archive_df.where(col("run_id") == run_id).drop("run_id"),
            file_rows=max(100, row_count // 100),
        )
    return list_files_by_start_hour(runs)


def rollup_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert sessions from the log lines into the latest timed run, write the result as a new run, and read it back."""
    root = create_data_root(spark)
    run_id = root.timed.new_run_id()
    upsert_timed_rollup(
        root,
        table(spark, sf_dir, "raw_lines"),
        run_id,
        stored=read_latest_timed_run(spark, sf_dir),
    )
    return root.timed.read(run_id)


def rollup_backfill_from_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all sessions from the fact table as a typed run, and read it back."""
    root = create_data_root(spark)
    return root.typed.read(
        backfill_typed_rollup(root, table(spark, sf_dir, "fact_events"))
    )


def rollup_runs_merged_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all plain runs as one table despite their differing schemas, and summarize each run by date."""
    runs = create_data_root(spark).plain
    restore_runs(runs, table(spark, sf_dir, "rollup_plain"))
    return rollup_upkeep.summarize_runs(runs.read_all(), runs.latest())


def rollup_runs_consolidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the overlapping timed runs into one sorted table, deduplicated by session."""
    sessions = rollup_upkeep.consolidate_runs(table(spark, sf_dir, "rollup_timed"))
    return write_by_date(
        sessions, create_work_folder(spark) / "consolidated", SESSION_START_SORT_COLUMNS
    )


def rollup_run_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two latest plain runs session by session."""
    runs_df = table(spark, sf_dir, "rollup_plain")
    latest_ids = [
        run_id
        for (run_id,) in runs_df.select("run_id")
        .distinct()
        .orderBy(desc("run_id"))
        .take(2)
    ]
    new_df, old_df = (
        runs_df.where(col("run_id").isin(run_ids))
        for run_ids in (latest_ids[:1], latest_ids[1:])
    )
    return rollup_upkeep.diff_runs(old_df, new_df)


def rollup_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report stored timed sessions whose events are malformed, unsorted or inconsistent with their date and timestamps."""
    return rollup_upkeep.audit_timed_rollups(table(spark, sf_dir, "rollup_timed"))


def rollup_legacy_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the legacy rollups to the current layout and read them back."""
    root = create_data_root(spark)
    write_legacy_runs(table(spark, sf_dir, "rollup_legacy"), root.legacy)
    import_legacy_runs(root, root.legacy)
    return root.timed.read_all()


def decode_session_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the event lists of all timed runs into one row per event."""
    return explode_events(
        table(spark, sf_dir, "rollup_timed"), ["run_id", *SESSION_KEYS]
    )


def session_step_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an index of the last timestamp per session and token for the latest timed run."""
    return write_by_date(
        build_step_index(read_latest_timed_run(spark, sf_dir)),
        create_work_folder(spark) / "step_index",
    )


def rollup_sorted_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest timed run with each session's global sort position across all dates."""
    sessions = read_latest_timed_run(spark, sf_dir).select(*ROLLUP_COLUMNS)
    numbered_df = with_global_position(
        sessions, [*SESSION_START_SORT_COLUMNS, *SESSION_KEYS], "sort_position"
    )
    return write_by_date(
        numbered_df, create_work_folder(spark) / "export", ["sort_position"]
    )
