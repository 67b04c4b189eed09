"""Data retention jobs: expire old date partitions and process user erasure (right to be forgotten) requests.

Both jobs rewrite or drop whole date partitions and leave all other partitions untouched. Neither physically deletes
anything: superseded files and all older copies of rows are moved to a ``retired`` folder, and the data is only purged
once that folder's owner deletes it. Each job assumes it is the only writer and is safe to rerun after an interruption.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    lag,
    lit,
    nullif,
    row_number,
    when,
    xxhash64,
)

from funnelmill.functions.times import real_day
from funnelmill.scaling.frames import (
    get_shuffle_partitions,
    run_concurrently,
    union_all,
)
from funnelmill.scaling.hot_keys import transform_by_group_size
from funnelmill.scaling.lookups import look_up
from funnelmill.schema import FACT_SCHEMA, SESSION_KEYS, TEXT_ROLLUP_SCHEMA
from funnelmill.sources.changeovers import (
    Changeover,
    RowCountError,
    retire_leftover_files,
    list_pending_changeovers,
)
from funnelmill.sources.dated import (
    DATE_PARTITION_PREFIX,
    date_partition_name,
    date_writer,
    read_by_date,
    count_rows_per_date,
    create_small_df,
)
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.legacy import list_legacy_runs
from funnelmill.sources.rollup_runs import read_run, sorted_writer
from funnelmill.sources.scratch import materialize

_COUNTS_FOLDER = "counts"
_COUNT_SCHEMA = (
    "event_dt date, event string, row_count bigint, sessions bigint, users bigint"
)
_ERASURE_SCHEMA = (
    "table_name string, run_id bigint, event_dt date, rows_erased bigint, users_erased bigint, "
    "rows_left bigint, users_left bigint, rewritten boolean"
)


def expire_dates(
    root: DataRoot, cutoff_date: str | date | None, retired: Location
) -> None:
    """Drop fact table partitions before ``cutoff_date`` and archive their daily token counts.

    Rows with a null date never expire. The drop and the archived counts are committed together, and only if the row
    counts reconcile.
    """
    is_expired = col("event_dt") < expr(f"DATE '{real_day(cutoff_date)}'")
    changeover = Changeover.begin(root.fact)
    expired_rows = root.read_fact().where(is_expired)
    if partition_counts := count_rows_per_date(expired_rows):
        staging = changeover.folder / _COUNTS_FOLDER
        _count_tokens(expired_rows).write.parquet(staging.path)
        staging.mark_complete()
        if (
            count_rows_per_date(
                root.spark.read.parquet(staging.path), weight="row_count"
            )
            != partition_counts
        ):
            raise RowCountError(
                f"the counts in {staging.path} differ from the table, which was left as it is"
            )
        changeover.commit(
            [root.fact / partition for partition in partition_counts],
            [(staging, root.archive.location(root.archive.new_run_id()))],
        )
    retire_leftover_files(root.fact, retired)


def read_token_history(root: DataRoot) -> DataFrame:
    """Return row, session and user counts per date and token from both the archive and the fact table.

    Counts for expired dates are flagged as ``archived``. Late-arriving rows for an expired date are counted separately
    and added to the archived totals once they expire too.
    """
    pending_folders = [
        changeover.folder / _COUNTS_FOLDER
        for changeover in list_pending_changeovers(root.fact)
        if (changeover.folder / _COUNTS_FOLDER).exists()
    ]
    count_dfs = [
        root.archive.read_added(_COUNT_SCHEMA),
        *(root.spark.read.parquet(folder.path) for folder in pending_folders),
    ]
    archived = _sum_counts(union_all(count_dfs)).withColumn("archived", lit(True))
    return archived.unionByName(
        _count_tokens(root.read_fact()).withColumn("archived", lit(False))
    )


def _count_tokens(fact: DataFrame) -> DataFrame:
    """Count rows, distinct sessions and distinct users per date and token.

    Both distinct counts share one shuffle by date and user. Hot keys such as shared accounts are aggregated in stages.
    """
    keys = ("event_dt", "event", "user_id")
    session_id = col("session_id")
    has_session = col("user_id").isNotNull() & (session_id != "")
    has_user = col("user_id") != ""

    def count_small_groups(df: DataFrame) -> DataFrame:
        # One sort uses less memory than chained aggregations in a task, and is fastest with a numeric leading key.
        window = Window.partitionBy("_group", *keys).orderBy(session_id)
        is_new_session = ~session_id.eqNullSafe(lag(session_id).over(window))
        is_new_user = row_number().over(window) == 1
        return df.withColumn("_group", xxhash64(*keys)).select(
            *keys,
            lit(1).alias("row_count"),
            when(has_session & is_new_session, 1).otherwise(0).alias("sessions"),
            when(has_user & is_new_user, 1).otherwise(0).alias("users"),
        )

    def count_large_groups(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, session_id)
            .count()
            .groupBy(*keys)
            .agg(
                F.sum("count").alias("row_count"),
                count_if(has_session).alias("sessions"),
            )
            .withColumn("users", when(has_user, 1).otherwise(0))
        )

    events = fact.select(*keys, session_id)
    num_partitions = get_shuffle_partitions(fact)
    return _sum_counts(
        transform_by_group_size(
            events,
            ["event_dt", "user_id"],
            count_small_groups,
            count_large_groups,
            gather=True,
            min_tasks=num_partitions,
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("row_count", "sessions", "users")]
    return counts.groupBy("event_dt", "event").agg(*totals)


@dataclass(frozen=True)
class _PartitionedTable:
    """A date-partitioned fact table or rollup run, with its user id column and whether its files are sorted."""

    name: str
    run_id: int | None
    folder: Location
    user_column: str = "user_id"
    sorted: bool = False

    def read(self) -> DataFrame:
        if self.run_id is None:
            return read_by_date(self.folder, FACT_SCHEMA)
        return read_run(self.folder, TEXT_ROLLUP_SCHEMA)


def erase_users(root: DataRoot, requests: DataFrame, retired: Location) -> DataFrame:
    """Remove all rows for the users in ``requests`` from the fact table and all rollup runs, including legacy runs.

    User ids must match exactly; requests with a null or empty ``user_id`` are quarantined. Returns the erased and
    remaining counts per table, run and date, and whether the partition was ``rewritten``. Log files, quarantined lines
    and streaming job folders are not modified.
    """
    is_user_id_missing = coalesce("user_id", lit("")) == ""
    root.quarantine("erasure").add(
        requests.where(is_user_id_missing).withColumn("reason", lit("no_user_id"))
    )
    users = materialize(
        requests.where(~is_user_id_missing)
        .select(col("user_id").alias("_user"))
        .distinct()
    )

    tables = [_PartitionedTable("fact_events", None, root.fact)]
    for runs in (root.plain, root.timed, root.typed):
        name = f"rollup_{runs.folder.name}"
        tables += [
            _PartitionedTable(name, run_id, runs.location(run_id), sorted=runs.sorted)
            for run_id in runs.run_ids()
        ]
    tables += [
        _PartitionedTable("rollup_legacy", *run, "session_id")
        for run in list_legacy_runs(root.legacy).items()
    ]
    report_rows = [
        row
        for rows in run_concurrently(
            partial(_erase_from_table, table, users, retired) for table in tables
        )
        for row in rows
    ]
    for runs in (root.plain, root.timed, root.typed):
        runs.set_unfinished_aside()
        retire_leftover_files(runs.folder, retired)
    retire_leftover_files(root.legacy, retired)
    return create_small_df(root.spark, report_rows, _ERASURE_SCHEMA)


def _erase_from_table(
    table: _PartitionedTable, users: DataFrame, retired: Location
) -> list[tuple]:
    changeover = Changeover.begin(table.folder)
    stats_before = stats_after = _collect_erasure_stats(table, users)
    if expected_counts := {
        partition: stats.rows_left
        for partition, stats in stats_before.items()
        if stats.rows_erased
    }:
        flagged_rows = _flag_rows_for_erasure(
            table, users, date_partition_name().isin(*expected_counts)
        )
        retained_rows = flagged_rows.where("NOT _erased").drop(
            "_user", "_erased", "_file"
        )
        (sorted_writer if table.sorted else date_writer)(retained_rows).parquet(
            changeover.new.path
        )
        written_counts = count_rows_per_date(
            read_by_date(changeover.new, retained_rows.schema)
        )
        if written_counts != {
            partition: row_count
            for partition, row_count in expected_counts.items()
            if row_count
        }:
            raise RowCountError(
                f"the files in {changeover.new.path} differ from the table, which was left as it is"
            )
        moves = [
            (partition, table.folder / partition.name)
            for partition in changeover.new.children(DATE_PARTITION_PREFIX)
        ]
        changeover.commit(
            [table.folder / partition for partition in expected_counts], moves
        )
        stats_after = _collect_erasure_stats(table, users)
        if any(stats.rows_erased for stats in stats_after.values()):
            raise RowCountError(f"{table.folder.path} still holds rows of erased users")
    retire_leftover_files(table.folder, retired)

    def build_report_row(before: Row, after: Row | None) -> tuple:
        post_erasure_fields = (
            (after.rows_left, after.users_left, after.files != before.files)
            if after
            else (0, 0, True)
        )
        return (
            table.name,
            table.run_id,
            before.event_dt,
            before.rows_erased,
            before.users_erased,
            *post_erasure_fields,
        )

    return [
        build_report_row(stats, stats_after.get(partition))
        for partition, stats in stats_before.items()
    ]


def _flag_rows_for_erasure(
    table: _PartitionedTable, users: DataFrame, date_filter: Column
) -> DataFrame:
    """Return the rows matching ``date_filter``, adding ``_user``, ``_file`` and an ``_erased`` flag for rows to erase."""
    rows = (
        table.read()
        .where(date_filter)
        .withColumns({"_user": col(table.user_column), "_file": input_file_name()})
    )
    flagged_rows = look_up(
        rows,
        users.withColumn("_erased", lit(True)),
        ["_user"],
        ["_file", *SESSION_KEYS],
        "left",
    )
    return flagged_rows.fillna({"_erased": False})


def _collect_erasure_stats(
    table: _PartitionedTable, users: DataFrame
) -> Mapping[str, Row]:
    """Collect each date partition's counts of rows and users to erase and to retain, plus its first and last file."""
    should_erase = col("_erased")
    partition_stats = (
        _flag_rows_for_erasure(table, users, lit(True))
        .groupBy("event_dt", "_user", "_erased", "_file")
        .count()
        .groupBy("event_dt")
        .agg(
            F.sum(when(should_erase, col("count")).otherwise(0)).alias("rows_erased"),
            count_distinct(when(should_erase, col("_user"))).alias("users_erased"),
            F.sum(when(~should_erase, col("count")).otherwise(0)).alias("rows_left"),
            count_distinct(when(~should_erase, nullif("_user", lit("")))).alias(
                "users_left"
            ),
            array(F.min("_file"), F.max("_file")).alias("files"),
        )
    )
    return {
        row.folder: row
        for row in partition_stats.withColumn("folder", date_partition_name()).collect()
    }
