"""Check scans and shuffles in the core physical plans, since results alone would not reveal scaling regressions."""

import re
from pathlib import Path

import pytest

from funnelmill.functions.times import DateRange
from funnelmill.operators import requests
from funnelmill.operators.funnels import sequence_funnel, timed_funnel
from funnelmill.operators.rollups import plain_rollup, timed_rollup, typed_rollup
from funnelmill.queries import behaviour, funnels, loading, upkeep
from funnelmill.queries.shop import PURCHASE_STEPS, read_log_events, table
from funnelmill.schema import REQUEST_SCHEMA
from tests.helpers import create_df, get_physical_plan


@pytest.mark.parametrize(
    ("form", "funnel"), [("plain", sequence_funnel), ("timed", timed_funnel)]
)
def test_funnel_prunes_columns_and_partitions_and_shuffles_once(
    spark, root, odd_dir, form, funnel
):
    run_store = getattr(root, form)
    run_store.write_runs(table(spark, odd_dir, f"rollup_{form}"))
    plan = get_physical_plan(
        funnel(
            run_store.read(),
            PURCHASE_STEPS,
            DateRange.parse("2024-02-10", "2024-02-11"),
        )
    )
    assert "ReadSchema: struct<events:string>" in plan
    assert "PartitionFilters: [isnotnull(event_dt" in plan
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize("roll_up", [plain_rollup, timed_rollup, typed_rollup])
def test_rollup_splits_each_line_once_and_shuffles_once(spark, odd_dir, roll_up):
    plan = get_physical_plan(roll_up(read_log_events(spark, odd_dir)))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("split(") == 1
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [loading.parse_events, upkeep.decode_session_events, upkeep.rollup_integrity_audit],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_transitions_shuffle_the_events_once(spark, odd_dir):
    assert (
        get_physical_plan(behaviour.event_transitions(spark, odd_dir)).count(
            "hashpartitioning(user_id"
        )
        == 1
    )


def test_user_funnel_pushes_down_step_filter(spark, odd_dir):
    assert "In(event, [" in get_physical_plan(
        funnels.user_funnel_across_sessions(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("form", "answer"),
    [
        ("plain", requests.answer_sequence_requests),
        ("timed", requests.answer_timed_requests),
    ],
)
def test_single_day_request_reads_only_its_run_and_date_partition(
    spark, root, odd_dir, form, answer
):
    run_store = getattr(root, form)
    run_store.write_runs(table(spark, odd_dir, f"rollup_{form}"))
    rollups_df = run_store.all_pieces()
    for file in Path(run_store.folder.path).rglob("*.parquet"):
        if "run_id=1000/event_dt=2024-02-10/" not in str(file):
            file.write_text("made unreadable for the test")
    request_df = create_df(
        spark,
        [(1, "2024-02-10", "2024-02-10", "item:view:page,order:pay:done", 1000)],
        REQUEST_SCHEMA,
    )
    assert answer(request_df, rollups_df, run_store.latest()).first().total_events > 0


def test_timed_requests_push_down_first_step_and_decode_only_requested_tokens(
    spark, odd_dir
):
    request_df = create_df(
        spark, [(1, "2024-02-10", "2024-02-10", "first,second", 1000)], REQUEST_SCHEMA
    )
    plan = get_physical_plan(
        requests.answer_timed_requests(
            request_df, table(spark, odd_dir, "rollup_timed")
        )
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_id,1000\).*StringContains\(events,,first\]\)",
        plan,
    )
    assert "IN (first,second)" in plan


def test_session_start_range_filter_is_pushed_down(spark, root, odd_dir):
    root.timed.write_runs(table(spark, odd_dir, "rollup_timed"))
    plan = get_physical_plan(
        root.timed.read_started_between("2024-02-10 08", "2024-02-10 09")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(session_min_ts.*LessThanOrEqual\(session_min_ts",
        plan,
    )
