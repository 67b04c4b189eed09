"""Inspect, compare and repair stored rollup runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
    when,
)

from funnelmill.functions.event_lists import decode_timed, split_raw_items
from funnelmill.functions.times import epoch_to_date, time_text
from funnelmill.operators.rollups import timed_detail_columns
from funnelmill.scaling.frames import with_column_evaluated_once
from funnelmill.schema import ROLLUP_COLUMNS, ROLLUP_DETAILS, SESSION_KEYS

NO_ITEMS = "no_items"


def summarize_runs(rollups: DataFrame, latest_run_id: int | None) -> DataFrame:
    """Count all sessions, sessions with events and sessions with a platform for each run and date."""
    platform = col("platform") if "platform" in rollups.columns else lit(None)
    return rollups.groupBy("run_id", "event_dt").agg(
        count("*").alias("sessions"),
        count_if(col("events") != "").alias("with_events"),
        count(platform).alias("with_platform"),
        col("run_id").eqNullSafe(latest_run_id).alias("is_latest"),
    )


def consolidate_runs(rollups: DataFrame) -> DataFrame:
    """Deduplicate sessions across runs, keeping each session's record from the latest run that contains it."""
    return (
        rollups.groupBy(*SESSION_KEYS)
        .agg(
            max_by(struct(*ROLLUP_DETAILS, "run_id"), "run_id").alias("latest"),
            F.min("run_id").alias("first_run_id"),
            count("*").alias("run_count"),
        )
        .select(*SESSION_KEYS, "latest.*", "first_run_id", "run_count")
    )


def diff_runs(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Compare two plain runs, returning each session's change status and comma-separated item count in each run."""

    def pack_details(run: DataFrame, name: str) -> DataFrame:
        return run.select(*SESSION_KEYS, struct("event_dt", "events").alias(name))

    def split_events(name: str) -> Column:
        text = col(name)["events"]
        return when(text != "", split(text, ",")).when(col(name).isNotNull(), array())

    old_items = col("old_pieces")
    new_items = col("new_pieces")
    status = (
        when(old_items.isNull(), "added")
        .when(new_items.isNull(), "removed")
        .when(sort_array(old_items) != sort_array(new_items), "changed")
        .when(~col("old.event_dt").eqNullSafe(col("new.event_dt")), "redated")
        .when(old_items != new_items, "reordered")
        .otherwise("same")
    )
    return (
        pack_details(old_run, "old")
        .join(pack_details(new_run, "new"), list(SESSION_KEYS), "full")
        .withColumns(
            {"old_pieces": split_events("old"), "new_pieces": split_events("new")}
        )
        .select(
            *SESSION_KEYS,
            status.alias("status"),
            *(
                array_size(name).cast("bigint").alias(name)
                for name in ("old_pieces", "new_pieces")
            ),
        )
    )


def audit_timed_rollups(rollups: DataFrame) -> DataFrame:
    """Validate event lists and their derived columns, returning one row per stored session and failed check."""
    seconds = col("seconds")
    first_s = array_min(seconds)
    last_s = array_max(seconds)
    item_count = size(seconds)
    checks = {
        "bad_item": item_count < size(split_raw_items(col("events"))),
        "unsorted": seconds != sort_array(seconds),
        "wrong_min": ~col("session_min_ts").eqNullSafe(time_text(first_s)),
        "wrong_max": ~col("session_max_ts").eqNullSafe(time_text(last_s)),
        "wrong_date": ~col("event_dt").eqNullSafe(epoch_to_date(first_s)),
    }
    failed_checks = array_compact(
        array(*(when(failed, problem) for problem, failed in checks.items()))
    )
    return rollups.withColumn("seconds", decode_timed(col("events"))["epoch_s"]).select(
        "run_id",
        *SESSION_KEYS,
        explode(
            when(item_count == 0, array(lit(NO_ITEMS))).otherwise(failed_checks)
        ).alias("problem"),
        item_count.cast("bigint").alias("items"),
    )


def swap_id_columns(legacy_df: DataFrame) -> DataFrame:
    """Swap ``user_id`` and ``session_id``, which are reversed in legacy rollups."""
    return legacy_df.withColumns(
        {"user_id": col("session_id"), "session_id": col("user_id")}
    )


def repair_legacy_rollups(legacy_df: DataFrame) -> DataFrame:
    """Migrate legacy timed rollups to the current format: swap the IDs, sort the events and recompute the times."""
    items = col("items")
    return (
        with_column_evaluated_once(
            swap_id_columns(legacy_df), "items", sort_array(decode_timed(col("events")))
        )
        .where(size(items) > 0)
        .withColumns(timed_detail_columns(items))
        .select("run_id", *ROLLUP_COLUMNS)
    )


def find_unrepairable_rows(legacy_df: DataFrame) -> DataFrame:
    """Return the rows that ``repair_legacy_rollups`` drops, with a ``reason`` column."""
    return legacy_df.where(size(decode_timed(col("events"))) == 0).withColumn(
        "reason", lit(NO_ITEMS)
    )
