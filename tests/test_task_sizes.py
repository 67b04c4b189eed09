"""Tests that task count scales with event volume while task size stays bounded. All events are synthetic."""

import re

import pytest
from pyspark.sql.functions import regexp_replace

from funnelmill.operators.conversion import compute_event_odds_ratios
from funnelmill.operators.funnel_breakdowns import find_next_events_at_dropoff
from funnelmill.operators.paths import compute_transitions
from funnelmill.operators.traffic import build_token_catalog
from funnelmill.scaling.frames import union_all
from funnelmill.schema import SESSION_KEYS
from funnelmill.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS, overridden
from tests.helpers import get_physical_plan, collect_sorted_rows

ROWS_PER_TASK = 100
# Above this many shuffle partitions, Spark buffers each map task's rows in memory.
NUM_STREAMING_TASKS = 200

pytestmark = pytest.mark.parametrize("sessions", [500, 1000])


@pytest.fixture
def events(spark, sessions):
    """Yield events for two sessions per user, each with events a, b, c, d one second apart."""
    with overridden(spark, {MAX_GROUP_ROWS.key: 50, MAX_TASK_ROWS.key: ROWS_PER_TASK}):
        yield spark.range(4 * sessions).selectExpr(
            "string(id div 8) AS user_id",
            "string(id div 4) AS session_id",
            "id AS epoch_s",
            "chr(97 + id % 4) AS event",
        )


def get_shuffle_partition_counts(df, keys):
    """Return the partition count of each shuffle whose partitioning columns include ``keys``."""
    shuffles = re.findall(r"hashpartitioning\((.*?), (\d+)\)", get_physical_plan(df))
    return [
        int(num_partitions)
        for columns, num_partitions in shuffles
        if all(key in columns for key in keys)
    ]


def test_catalog_shuffles_by_user_once_into_bounded_partitions(events, sessions):
    catalog_df = build_token_catalog(events)
    num_users = sessions // 2
    assert get_shuffle_partition_counts(catalog_df, ["user_id"]) == [
        4 * sessions // ROWS_PER_TASK
    ]
    assert collect_sorted_rows(
        catalog_df.select("event", "sessions", "users", "entries", "exits")
    ) == [
        ("a", sessions, num_users, sessions, 0),
        ("b", sessions, num_users, 0, 0),
        ("c", sessions, num_users, 0, 0),
        ("d", sessions, num_users, 0, sessions),
    ]


def test_catalog_partitions_skewed_user_by_session_and_counts_user_once(
    events, sessions
):
    # Derive the constant from a column, because Spark would optimize a literal out of the shuffle keys.
    catalog_df = build_token_catalog(
        events.withColumn("user_id", regexp_replace("user_id", ".+", "kiosk"))
    )
    assert get_shuffle_partition_counts(catalog_df, ["session_id"]) == [
        4 * sessions // ROWS_PER_TASK
    ]
    assert collect_sorted_rows(catalog_df.select("event", "sessions", "users")) == [
        (token, sessions, 1) for token in "abcd"
    ]


def test_transitions_are_sorted_in_bounded_partitions(events, sessions):
    result_df = compute_transitions(events)
    assert get_shuffle_partition_counts(result_df, SESSION_KEYS) == [
        4 * sessions // ROWS_PER_TASK
    ]
    assert collect_sorted_rows(result_df) == [
        (*pair, sessions, sessions, 1.0, 1.0) for pair in ("ab", "bc", "cd")
    ]


def test_dropoffs_shuffle_by_session_once_into_bounded_partitions(events, sessions):
    result_df = find_next_events_at_dropoff(events, "a,b,x")
    assert get_shuffle_partition_counts(result_df, SESSION_KEYS) == [
        4 * sessions // ROWS_PER_TASK
    ]
    assert collect_sorted_rows(result_df) == [(2, "c", sessions, 1.0)]


def test_odds_ratios_are_computed_in_bounded_partitions(events, sessions, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "funnelmill.operators.conversion.materialize",
        lambda df: captured_dfs.append(df) or df,
    )
    result_df = compute_event_odds_ratios(events, entry="b", goal="d")
    assert get_shuffle_partition_counts(captured_dfs[0], SESSION_KEYS) == [
        4 * sessions // ROWS_PER_TASK
    ]
    assert collect_sorted_rows(result_df) == [
        (token, sessions, 0, 0, 0, 2 * sessions + 1.0) for token in "ac"
    ]


@pytest.mark.parametrize(
    "setting", [{MAX_TASK_ROWS.key: 5}, {"spark.sql.shuffle.partitions": 600}]
)
def test_shuffle_partitions_are_capped_at_bypass_threshold_for_few_large_splits(
    spark, events, sessions, setting, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        "funnelmill.operators.conversion.materialize",
        lambda df: captured_dfs.append(df) or df,
    )
    with overridden(spark, setting):
        result_df = compute_event_odds_ratios(events, entry="b", goal="d")
        assert get_shuffle_partition_counts(captured_dfs[0], SESSION_KEYS) == [
            NUM_STREAMING_TASKS
        ]
        assert get_shuffle_partition_counts(
            compute_transitions(events), SESSION_KEYS
        ) == [NUM_STREAMING_TASKS]
        assert get_shuffle_partition_counts(
            build_token_catalog(events), ["user_id"]
        ) == [NUM_STREAMING_TASKS]
    assert collect_sorted_rows(result_df) == [
        (token, sessions, 0, 0, 0, 2 * sessions + 1.0) for token in "ac"
    ]


def test_shuffle_partitions_scale_with_row_count_for_many_splits(
    spark, events, sessions
):
    with overridden(spark, {MAX_TASK_ROWS.key: 40}):
        result_df = compute_transitions(union_all([events] * 10))
    assert get_shuffle_partition_counts(result_df, SESSION_KEYS) == [sessions]
