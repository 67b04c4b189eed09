"""Fact table maintenance jobs. Each job assumes it is the table's only writer while it runs."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, pmod, xxhash64

from funnelmill.operators.parsing import (
    REPLAYED,
    retry_with_repaired_times,
    to_fact_rows,
)
from funnelmill.plans.loads import screened_events
from funnelmill.schema import EVENT_DEDUP_KEYS, FACT_SCHEMA
from funnelmill.sources.changeovers import (
    Changeover,
    RowCountError,
    complete_pending_changeovers,
)
from funnelmill.sources.dated import (
    DATE_PARTITION_PREFIX,
    append_by_date,
    plan_file_moves,
    read_by_date,
    create_small_df,
    write_by_date,
)
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.scratch import materialize

_MAX_TIME_RANGES = 32
# Keep adjacent rows together in blocks of this size for better compression.
_ROWS_KEPT_TOGETHER = 1024


def merge_into_fact(root: DataRoot, lines: DataFrame) -> None:
    """Deduplicate the events in ``lines`` and append those missing from the fact table. No existing file is changed."""
    complete_pending_changeovers(root.fact)
    dedup_keys = list(EVENT_DEDUP_KEYS)
    with screened_events(lines, root.quarantine("fact")) as events:
        incoming_df = to_fact_rows(events)
        days = sorted(
            row.event_dt for row in incoming_df.select("event_dt").distinct().collect()
        )
        if days:
            existing_keys = (
                root.read_fact()
                .where(_build_event_ts_filter(days))
                .select(dedup_keys)
                .distinct()
            )
            new_rows = (
                incoming_df.groupBy(dedup_keys)
                .agg(F.min("event_dt").alias("event_dt"))
                .join(existing_keys, dedup_keys, "left_anti")
            )
            append_by_date(new_rows, root.fact)


def _build_event_ts_filter(days: Sequence[date]) -> Column:
    """Build a filter of a few ``event_ts`` ranges covering ``days``, so Parquet can skip files for other dates.

    Partition pruning on ``event_dt`` is not safe here, since an existing event may be in the null date partition.
    """
    gap_indices = sorted(
        range(1, len(days)), key=lambda index: days[index - 1] - days[index]
    )
    split_indices = sorted(
        index
        for index in gap_indices[: _MAX_TIME_RANGES - 1]
        if (days[index] - days[index - 1]).days > 1
    )
    ranges = zip([0, *split_indices], [*split_indices, len(days)])
    return reduce(
        or_,
        (
            col("event_ts").between(f"{days[i]} 00", f"{days[j - 1]} 24")
            for i, j in ranges
        ),
    )


def replay_quarantine(root: DataRoot) -> DataFrame:
    """Replay quarantined lines whose only error is the timestamp format into the fact table.

    Other lines stay in quarantine. Both locations are updated in a single commit, so no line is lost or duplicated.
    Returns all previously quarantined lines with the status assigned by ``retry_with_repaired_times``.
    """
    changeover = Changeover.begin(root.fact)
    quarantine = root.quarantine("fact")
    old_runs = [quarantine.location(run_id) for run_id in quarantine.run_ids()]
    quarantined_df = quarantine.read_lines()
    retried_df = materialize(retry_with_repaired_times(quarantined_df))
    is_replayed = col("status") == REPLAYED
    if not retried_df.where(is_replayed).isEmpty():
        replayed_df = write_by_date(
            retried_df.where(is_replayed).select("event_dt", *EVENT_DEDUP_KEYS),
            changeover.new,
        )
        staged_quarantine = changeover.folder / "quarantine"
        retried_df.where(~is_replayed).select(*quarantined_df.columns).hint(
            "rebalance"
        ).write.parquet(staged_quarantine.path)
        staged_quarantine.mark_complete()
        if (
            replayed_df.count()
            + root.spark.read.parquet(staged_quarantine.path).count()
            != quarantined_df.count()
        ):
            raise RowCountError(
                f"the files in {changeover.folder.path} do not hold every quarantined line once"
            )
        new_run = quarantine.location(quarantine.new_run_id())
        changeover.commit(
            old_runs,
            [*plan_file_moves(changeover.new, root.fact), (staged_quarantine, new_run)],
        )
    return retried_df


def compute_file_statistics(table: Location) -> DataFrame:
    """Count the ``files``, ``bytes`` and ``rows`` in each date partition of a fact table."""
    return (
        read_by_date(table, FACT_SCHEMA)
        .groupBy("event_dt", col("_metadata.file_name"), col("_metadata.file_size"))
        .count()
        .groupBy("event_dt")
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact_fact(root: DataRoot, file_bytes: int = 128 * 2**20) -> DataFrame:
    """Compact date partitions that have more files than their size requires into files of about ``file_bytes``.

    Row counts are validated before the new files replace the old ones, in a single commit for all partitions (see
    ``sources.changeovers``). Returns ``files_before`` and ``files_after`` per date.
    """
    changeover = Changeover.begin(root.fact)
    stats_before = (
        compute_file_statistics(root.fact).collect() if root.fact.exists() else []
    )
    target_file_counts = {
        stats.event_dt: num_files
        for stats in stats_before
        if (num_files := math.ceil(stats.bytes / file_bytes)) < stats.files
    }
    stats_after = {stats.event_dt: stats for stats in stats_before}
    if target_file_counts:
        _rewrite(root.read_fact(), target_file_counts, changeover.new)
        staged_stats = {
            stats.event_dt: stats
            for stats in compute_file_statistics(changeover.new).collect()
        }
        if {day: stats.rows for day, stats in staged_stats.items()} != {
            day: stats_after[day].rows for day in target_file_counts
        }:
            raise RowCountError(
                f"the files in {changeover.new.path} differ from the table, which was left as it is"
            )
        moves = [
            (partition, root.fact / partition.name)
            for partition in changeover.new.children(DATE_PARTITION_PREFIX)
        ]
        changeover.commit([target for _, target in moves], moves)
        stats_after |= staged_stats
    report = [
        (stats.event_dt, stats.files, stats_after[stats.event_dt].files)
        for stats in stats_before
    ]
    return create_small_df(
        root.spark, report, "event_dt date, files_before bigint, files_after bigint"
    )


def _rewrite(
    fact: DataFrame, target_file_counts: dict[date | None, int], target: Location
) -> None:
    """Rewrite the given date partitions with one task per output file.

    Rows are distributed by their position in the source file, so duplicate rows do not cause skew.
    """
    file_counts = list(target_file_counts.values())
    task_plan = list(
        zip(target_file_counts, file_counts, accumulate(file_counts, initial=0))
    )
    block_id = xxhash64("_metadata.file_path") % 2**31 + expr(
        f"_metadata.row_index div {_ROWS_KEPT_TOGETHER}"
    )
    task_plan_df = broadcast(
        create_small_df(
            fact.sparkSession, task_plan, "day date, files bigint, first_task bigint"
        )
    )
    (
        fact.withColumn("place", block_id)
        .join(task_plan_df, col("event_dt").eqNullSafe(col("day")))
        .where(
            col("event_dt").isin([day for day in target_file_counts if day])
            | col("event_dt").isNull()
        )
        .select(
            *fact.columns,
            (col("first_task") + pmod("place", "files")).cast("int").alias("task"),
        )
        .repartitionById(sum(file_counts), "task")
        .drop("task")
        .write.partitionBy("event_dt")
        .parquet(target.path)
    )
