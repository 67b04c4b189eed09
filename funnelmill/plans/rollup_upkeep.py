"""Rollup maintenance: create runs from stored data through upserts, backfills and imports, and inspect file layout."""

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dense_rank, substring

from funnelmill.operators.parsing import (
    extract_fact_events,
    filter_rejected,
    find_invalid_fact_rows,
)
from funnelmill.operators.pieces import with_piece_columns, upsert_sessions
from funnelmill.operators.rollup_upkeep import (
    find_unrepairable_rows,
    swap_id_columns,
    repair_legacy_rollups,
)
from funnelmill.plans.loads import screened_events
from funnelmill.scaling.hot_keys import build_group_sample_filter
from funnelmill.schema import EVENT_COLUMNS, ROLLUP_COLUMNS
from funnelmill.sources.dated import create_empty_df
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.legacy import list_legacy_runs, read_legacy_runs
from funnelmill.sources.rollup_runs import RollupRuns, file_sort_key
from funnelmill.sources.scratch import materialize, temporary_work_folder


def upsert_timed_rollup(
    root: DataRoot, lines: DataFrame, run_id: int, stored: DataFrame | None = None
) -> None:
    """Upsert ``lines`` into the ``stored`` sessions (by default the previous timed run) and write run ``run_id``.

    The run id is the batch's idempotency key: the call is a no-op if the run is already complete, and a
    retry after an interruption starts from the same previous run.
    """
    if root.timed.has(run_id):
        return
    if stored is None:
        previous_run_id = root.timed.latest(before=run_id)
        stored = (
            create_empty_df(root.spark, root.timed.form.schema)
            if previous_run_id is None
            else root.timed.pieces(previous_run_id)
        )
    with screened_events(
        lines, root.quarantine("rollup_timed"), run_id, columns=EVENT_COLUMNS
    ) as events:
        root.timed.write(run_id, upsert_sessions(stored, events, root.timed.form))


def backfill_typed_rollup(
    root: DataRoot, fact: DataFrame | None = None, run_id: int | None = None
) -> int:
    """Rebuild all sessions from a fact table (by default the root's) as a new typed run and return its id."""
    fact = root.read_fact() if fact is None else fact
    run_id = root.typed.new_run_id(run_id)
    flagged_rows = fact.withColumn("_sampled", build_group_sample_filter(fact))
    is_sampled = col("_sampled")
    with temporary_work_folder(root.spark) as staging:
        # A single scan finds the rows to quarantine and draws the sample used to detect oversized sessions.
        invalid_or_sampled = materialize(
            find_invalid_fact_rows(flagged_rows, also=is_sampled), staging
        )
        root.quarantine("rollup_typed").add(
            filter_rejected(invalid_or_sampled).drop("_sampled"), run_id
        )
        root.typed.write_events(
            run_id,
            extract_fact_events(fact),
            sample=extract_fact_events(invalid_or_sampled.where(is_sampled)),
        )
    return run_id


def import_legacy_runs(root: DataRoot, folder: Location) -> None:
    """Repair and import the legacy timed runs in ``folder``, skipping runs that are already imported."""
    if pending_runs := _find_unimported_runs(folder, root.timed):
        legacy_rollups = read_legacy_runs(pending_runs)
        root.quarantine("legacy_import").add(find_unrepairable_rows(legacy_rollups))
        root.timed.write_runs(repair_legacy_rollups(legacy_rollups))


def import_legacy_plain_runs(root: DataRoot, folder: Location) -> None:
    """Import the legacy plain runs in ``folder``. Event lists keep their order, as they have no timestamps to sort by."""
    if pending_runs := _find_unimported_runs(folder, root.plain):
        root.plain.write_runs(swap_id_columns(read_legacy_runs(pending_runs)))


def _find_unimported_runs(folder: Location, runs: RollupRuns) -> list[Location]:
    return [
        run for run_id, run in list_legacy_runs(folder).items() if not runs.has(run_id)
    ]


def restore_runs(runs: RollupRuns, archive: DataFrame) -> None:
    """Write each run in ``archive`` to its own run folder, dropping extra columns that are entirely null in that run."""
    extra_columns = [
        column
        for column in archive.columns
        if column not in ("run_id", *ROLLUP_COLUMNS)
    ]
    if not extra_columns:
        runs.write_runs(archive)
        return
    run_ids_by_null_columns = defaultdict(list)
    for run_id, *counts in (
        archive.groupBy("run_id").agg(*map(F.count, extra_columns)).collect()
    ):
        run_ids_by_null_columns[
            tuple(column for column, count in zip(extra_columns, counts) if not count)
        ].append(run_id)
    for null_columns, run_ids in run_ids_by_null_columns.items():
        runs.write_runs(archive.where(col("run_id").isin(run_ids)).drop(*null_columns))


def list_files_by_start_hour(runs: RollupRuns) -> DataFrame:
    """Return the session count and file range per run, date and hour of ``session_min_ts`` for sorted runs.

    Files within each date partition are numbered from 1 in sort order.
    """
    session_start = col("session_min_ts")
    partition_keys = ["run_id", "event_dt"]
    return (
        with_piece_columns(runs.all_pieces())
        .withColumns(
            {
                "start_hour": substring(session_start, 1, len("yyyy-MM-dd HH")),
                "file": file_sort_key(),
            }
        )
        .groupBy(*partition_keys, "start_hour", "file")
        .agg(
            count_if(col("piece") == 1).alias("sessions"),
            F.min(session_start).alias("first"),
            F.max(session_start).alias("last"),
        )
        .withColumn(
            "file",
            dense_rank().over(Window.partitionBy(partition_keys).orderBy("file")),
        )
        .groupBy(*partition_keys, "start_hour")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.min("first").alias("first_start"),
            F.max("last").alias("last_start"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
    )
