"""Check how many times the backfill and the streaming rollup scan their input. All events are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel

from funnelmill.operators import pieces
from funnelmill.plans.rollup_upkeep import backfill_typed_rollup
from funnelmill.scaling import ordering
from funnelmill.schema import EVENT_SCHEMA, FACT_SCHEMA
from funnelmill.streaming.rollup import StreamingRollup
from tests.helpers import create_df, sort_rows, collect_sorted_rows

DAY = date(2024, 3, 1)
TIME = "2024-03-01 10:00:00"


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_backfill_scans_fact_table_twice(spark, root):
    fact_df, rows_read = with_read_counter(
        create_df(spark, [(DAY, "s", "u", TIME, "a")] * 10, FACT_SCHEMA)
    )
    backfill_typed_rollup(root, fact_df)
    assert rows_read.value == 20


def test_backfill_routes_each_row_to_rollup_or_quarantine(spark, root, either_route):
    valid_rows = [*[(DAY, "s", "u", TIME, "a")] * 20, (DAY, "s", "", TIME, "")]
    invalid_rows = [
        *[(DAY, "s", None, TIME, "a", "null_column")] * 2,
        (None, "s", "u", TIME, "a", "null_column"),
        (None, None, None, None, None, "null_column"),
        (DAY, "", "u", TIME, "a", "empty_session_id"),
        (DAY, "s", "u", "2024-02-30 10:00:00", "a", "bad_timestamp"),
    ]
    run_id = backfill_typed_rollup(
        root,
        create_df(spark, valid_rows + [row[:-1] for row in invalid_rows], FACT_SCHEMA),
    )
    assert collect_sorted_rows(root.typed.read().select("user_id", "events.event")) == [
        ("", ("",)),
        ("u", ("a",) * 20),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(root.quarantine("rollup_typed").location(run_id).path)
    ) == sort_rows(invalid_rows)


def test_backfill_splits_only_oversized_sessions_across_tasks(spark, root, monkeypatch):
    monkeypatch.setattr(ordering, "_numbered_runs", Mock(wraps=ordering._numbered_runs))
    rows = [(DAY, "monitor", "u", TIME, "a")] * 60_000 + [
        (DAY, "s", "u", TIME, "a")
    ] * 2000
    backfill_typed_rollup(root, create_df(spark, rows, FACT_SCHEMA))
    oversized_df = ordering._numbered_runs.call_args.args[0]
    assert collect_sorted_rows(oversized_df.groupBy("session_id").count()) == [
        ("monitor", 60_000)
    ]


def test_streaming_rollup_scans_batch_once_and_leaves_it_uncached(
    spark, folder, either_route
):
    events_df, rows_read = with_read_counter(
        create_df(spark, [("u", "s", 0, "a")] * 20, EVENT_SCHEMA)
    )
    StreamingRollup(folder).upsert(events_df, 0)
    assert collect_sorted_rows(
        StreamingRollup(folder).read().select("events.event")
    ) == [(("a",) * 20,)]
    assert rows_read.value == 20 and events_df.storageLevel == StorageLevel.NONE


def test_layers_are_merged_without_changed_key_lookup(spark, folder, monkeypatch):
    monkeypatch.setattr(pieces, "look_up", Mock(wraps=pieces.look_up))
    rollup = StreamingRollup(folder)
    for batch_id, users in enumerate((["", "u"], [], ["u", "v"])):
        rollup.upsert(
            create_df(spark, [(user, "s", 0, "a") for user in users], EVENT_SCHEMA),
            batch_id,
        )
    rollup.compact()
    assert collect_sorted_rows(rollup.read().select("user_id", "events.event")) == [
        ("", ("a",)),
        ("u", ("a", "a")),
        ("v", ("a",)),
    ]
    assert not pieces.look_up.called
