"""Test which inputs are read when resuming a run and computing control totals. All log lines and rows are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest

from funnelmill.functions.times import DateRange
from funnelmill.operators.reconciliation import control_totals
from funnelmill.plans import full_run
from funnelmill.plans.full_run import FullRun, ReconciliationError
from funnelmill.plans.retention import expire_dates
from funnelmill.schema import FACT_SCHEMA, TEXT_ROLLUP_SCHEMA
from funnelmill.sources.dated import append_by_date
from funnelmill.sources.scratch import materialize
from tests.helpers import (
    SimulatedInterruption,
    create_df,
    make_log_line,
    get_physical_plan,
    collect_sorted_rows,
    stopped_at_move,
    write_log,
)

STEPS = "a:a:a,b:b:b"
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
LINES = [
    *[make_log_line(time="2024-03-01 23:59:00.5", token="a:a:a")] * 2,
    make_log_line(time="2024-03-02 00:01:00", token="b:b:b"),
    make_log_line(user="", token="::"),
    make_log_line(session=""),
    "",
]
EXPECTED_TIMED_EVENT_LISTS = [
    ("", "[2024-03-01 10:00:00,::]"),
    (
        "u",
        "[2024-03-01 23:59:00,a:a:a],[2024-03-01 23:59:00,a:a:a],[2024-03-02 00:01:00,b:b:b]",
    ),
]


@pytest.fixture
def site(root):
    write_log(root.folder, "logs/1.log", LINES)
    return root


def read_timed_event_lists(site):
    return collect_sorted_rows(site.timed.read().select("user_id", "events"))


@pytest.mark.parametrize("only_dates", [None, DateRange(FIRST, FIRST)])
def test_resumed_run_does_not_reread_logs(site, only_dates, monkeypatch):
    monkeypatch.setattr(full_run, "read_log_lines", Mock(wraps=full_run.read_log_lines))
    FullRun(site, "logs", 7, STEPS, only_dates).advance(stop_after="plain_rollup")
    totals = collect_sorted_rows(
        FullRun(site, "logs", 7, STEPS, only_dates).finish().rows
    )
    assert totals == [
        (FIRST, 3, 2, 4, 1, 1),
        *([] if only_dates else [(SECOND, 1, 0, 0, 0, 0)]),
    ]
    assert read_timed_event_lists(site) == EXPECTED_TIMED_EVENT_LISTS
    assert full_run.read_log_lines.call_count == 1


def test_resumed_run_detects_rewritten_log_file(site):
    run = FullRun(site, "logs", 7, STEPS)
    run.advance(stop_after="fact")
    write_log(site.folder, "logs/1.log", LINES[:3])
    run.advance(stop_after="timed_rollup")
    assert read_timed_event_lists(site) == EXPECTED_TIMED_EVENT_LISTS[1:]


@pytest.mark.parametrize("change", ["added rows", "stopped expiry"])
def test_resumed_run_does_not_roll_up_modified_fact_table(site, change):
    run = FullRun(site, "logs", 7, STEPS)
    run.advance(stop_after="fact")
    if change == "added rows":
        append_by_date(site.read_fact(), site.fact)
    else:
        with stopped_at_move(2):
            expire_dates(site, SECOND, site.folder / "retired")
    with pytest.raises(ReconciliationError):
        run.finish()
    assert read_timed_event_lists(site) == EXPECTED_TIMED_EVENT_LISTS


def test_resumed_run_does_not_roll_up_staged_data_from_failed_load(site, monkeypatch):
    run = FullRun(site, "logs", 7, STEPS, DateRange(FIRST, FIRST))
    write_log(site.folder, "logs/1.log", LINES[:2])
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            full_run, "replace_dates", Mock(side_effect=SimulatedInterruption)
        )
        run.advance()
    write_log(site.folder, "logs/1.log", LINES)
    run.advance(stop_after="fact")
    run.advance(stop_after="timed_rollup")
    assert read_timed_event_lists(site) == EXPECTED_TIMED_EVENT_LISTS


def compute_totals(spark, fact_rows, unloaded_rows, session_chunks):
    """Compute control totals. Each session chunk is (user, token, piece, pieces) and holds at most one event of session "s"."""
    schema = f"{TEXT_ROLLUP_SCHEMA}, piece int, pieces int"
    event_tables = [
        [(day, "s", user, "", token) for day, user, token in rows]
        for rows in (fact_rows, unloaded_rows)
    ]
    rollups = [
        [
            (
                user,
                "s",
                FIRST,
                "",
                "",
                token and template.format(token),
                *chunk_position,
            )
            for user, token, *chunk_position in session_chunks
        ]
        for template in ("{}", "[2024-03-01 10:00:00,{}]")
    ]
    input_dfs = [
        *(create_df(spark, rows, FACT_SCHEMA) for rows in event_tables),
        *(create_df(spark, rows, schema) for rows in rollups),
    ]
    return control_totals(*map(materialize, input_dfs), STEPS, DateRange(FIRST, FIRST))


def test_control_totals_scan_each_table_once(spark):
    totals_df = compute_totals(
        spark, [(FIRST, "u", "a:a:a")], [], [("u", "a:a:a", 1, 1)]
    )
    assert get_physical_plan(totals_df).count(") Scan parquet") == 4


def test_control_totals_count_nulls_duplicates_and_session_chunks(spark):
    fact_rows = [
        (FIRST, None, "a:a:a"),
        (None, None, None),
        *[(FIRST, "u", "a:a:a")] * 2,
        (FIRST, "v", "c:c:c"),
    ]
    session_chunks = [
        (None, "a:a:a", 1, 1),
        ("u", "a:a:a", 1, 3),
        ("u", "a:a:a", 2, 3),
        ("u", "b:b:b", 3, 3),
    ]
    session_chunks += [("v", "c:c:c", 1, 2), ("v", None, 2, 2), ("w", None, 1, 1)]
    totals_df = compute_totals(
        spark,
        fact_rows,
        [(SECOND, "u", "b:b:b"), (SECOND, "x", "b:b:b")],
        session_chunks,
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 1, 0, 0, 0, 0, 0),
        (FIRST, 4, 4, 5, 1, 1, 1),
    ]
