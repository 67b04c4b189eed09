"""Tests for streaming job output across micro-batches and restarts. All log lines are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelmill import cli
from funnelmill.functions.times import DateRange, day_start_seconds
from funnelmill.operators.rollups import to_timed_rollup
from funnelmill.schema import LANDED_SCHEMA
from funnelmill.settings import MAX_LIST_EVENTS, overridden
from funnelmill.streaming import events, visits
from funnelmill.streaming.funnels import StreamingSequenceFunnel, StreamingTimedFunnel
from funnelmill.streaming.landing import (
    MAX_DELAY,
    StreamingJobFolder,
    stream_landed_table,
    stream_log_files,
)
from funnelmill.streaming.replay import await_all, send_heartbeat
from funnelmill.streaming.rollup import StreamingRollup, start_session_rollup
from tests.helpers import (
    read_data_files,
    create_df,
    make_log_line,
    collect_sorted_rows,
    write_log,
)

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


def at(seconds):
    """Return the timestamp offset by ``seconds`` from the start of March 2."""
    return datetime(2024, 3, 2) + timedelta(seconds=seconds)


def line(seconds, token="a:a:a", **fields):
    return make_log_line(time=str(at(seconds)), token=token, **fields)


class StreamingJobHarness:
    """Append batches to a landing table and restart a streaming job from its checkpoint for each one."""

    def __init__(self, folder, start_job):
        self.inbox = folder / "inbox"
        self.target = StreamingJobFolder(folder / "job")
        self.job = start_job

    def run(self):
        await_all(self.job(stream_landed_table(self.inbox), self.target))

    def land(self, seconds, *lines):
        rows = [
            ("file", line_number, at(seconds), text)
            for line_number, text in enumerate(lines)
        ]
        create_df(self.inbox.spark, rows, LANDED_SCHEMA).coalesce(1).write.parquet(
            self.inbox.path, mode="append"
        )
        self.run()

    def wait_until(self, seconds):
        send_heartbeat(self.inbox, day_start_seconds(MARCH_2) + seconds)
        self.run()

    def repeat_batch(self, batch_id):
        """Replay a batch by simulating a crash after its output is written but before it is committed."""
        for commit_file in Path(self.target.folder.path, "progress/table/commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
        self.run()


def test_ingest_is_idempotent_on_batch_replay(spark, folder):
    harness = StreamingJobHarness(folder, events.start_fact_ingest)
    harness.land(10, line(0), line(0), "cut|short")
    harness.repeat_batch(0)
    harness.land(10**7, line(-1))
    assert collect_sorted_rows(
        events.read_ingested_fact(harness.target).groupBy("event_dt").count()
    ) == [(MARCH_1, 1), (MARCH_2, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(harness.target.quarantine.path).select("reason")
    ) == [("too_few_fields",)]


def test_dedupe_emits_immediately_and_drops_duplicates_across_batches(spark, folder):
    harness = StreamingJobHarness(folder, events.start_dedupe)
    harness.land(
        10,
        line(0, event_id="1"),
        line(0, event_id="1"),
        line(10**8, event_id="wrong clock"),
    )
    harness.repeat_batch(0)
    assert collect_sorted_rows(
        events.read_deduplicated_events(harness.target).select("event_id")
    ) == [("1",)]
    harness.land(
        MAX_DELAY,
        line(0, event_id="1", page="/other"),
        line(0, event_id="2"),
        line(-1, event_id="too late"),
    )
    assert collect_sorted_rows(
        events.read_deduplicated_events(harness.target).select("event_id")
    ) == [("1",), ("2",)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(harness.target.quarantine.path).select("reason")
        )
        == [("untimely",)] * 2
    )


def test_hourly_counts_include_open_windows_and_future_timestamp_does_not_close_them(
    folder,
):
    harness = StreamingJobHarness(folder, events.start_hourly_counts)
    harness.land(10, line(0), line(10**8))
    harness.repeat_batch(0)
    assert collect_sorted_rows(events.read_hourly_counts(harness.target)) == [
        (at(0), "a:a:a", 1, 0)
    ]
    harness.land(MAX_DELAY, line(3599, user=""))
    assert collect_sorted_rows(events.read_hourly_counts(harness.target)) == [
        (at(0), "a:a:a", 2, 1)
    ]


def test_late_event_moves_session_to_earlier_date(folder):
    harness = StreamingJobHarness(folder, start_session_rollup)
    rollup = StreamingRollup(harness.target.table)
    harness.land(10, line(5, "b:b:b"))
    harness.land(10**7, line(-5))
    harness.repeat_batch(1)
    assert collect_sorted_rows(
        to_timed_rollup(rollup.read()).select("event_dt", "events")
    ) == [(MARCH_1, "[2024-03-01 23:59:55,a:a:a],[2024-03-02 00:00:05,b:b:b]")]
    rows_before_compaction = collect_sorted_rows(rollup.read())
    rollup.compact()
    assert (
        collect_sorted_rows(rollup.read()) == rows_before_compaction
        and len(rollup.superseded()) == 2
    )
    assert rollup.pieces(DateRange(MARCH_2, MARCH_2)).inputFiles() == []


def test_streaming_rollup_batch_does_not_read_previous_output(folder):
    harness = StreamingJobHarness(folder, start_session_rollup)
    harness.land(10, *(line(0, session=str(i)) for i in range(500)))
    existing_files = read_data_files(harness.target.table)
    for name in existing_files:
        Path(harness.target.table.path, name).write_text("made unreadable for the test")
    harness.land(20, line(1, session="7"))
    new_files = read_data_files(harness.target.table).keys() - existing_files.keys()
    assert (
        sum(
            pq.ParquetFile(Path(harness.target.table.path, name)).metadata.num_rows
            for name in new_files
        )
        == 1
    )


@pytest.mark.parametrize("kind", [StreamingSequenceFunnel, StreamingTimedFunnel])
def test_streaming_funnel_updates_state_only_for_sessions_in_batch(folder, kind):
    funnel, queries = kind("a:a:a,b:b:b"), []
    harness = StreamingJobHarness(
        folder,
        lambda lines_df, target: queries.extend(funnel.start(lines_df, target))
        or queries[-1:],
    )
    harness.land(10, *(line(0, session=str(i)) for i in range(500)))
    harness.land(20, line(1, "b:b:b", session="7"))
    assert collect_sorted_rows(funnel.read(harness.target)) == [(MARCH_2, 500, 500, 1)]
    assert queries[-1].recentProgress[0]["stateOperators"][0]["numRowsUpdated"] == 1
    assert all(
        name.startswith("table/") for name in read_data_files(harness.target.folder)
    )


def test_rollup_caps_events_per_row_for_long_session_without_data_loss(spark, folder):
    harness = StreamingJobHarness(folder, start_session_rollup)
    with overridden(spark, {MAX_LIST_EVENTS.key: 5}):
        for seconds in (range(-4, 0), range(4), range(4, 8), range(8, 30)):
            harness.land(100, *map(line, seconds))
        harness.repeat_batch(3)
    event_lists = [
        event_list
        for file in Path(harness.target.table.path).glob("*/*/event_dt=*/*.parquet")
        for event_list in pq.ParquetFile(file).read()["events"]
    ]
    assert max(map(len, event_lists)) == 5
    assert collect_sorted_rows(
        StreamingRollup(harness.target.table).read().select("event_dt", "events.ts")
    ) == [(MARCH_1, tuple(map(at, range(-4, 30))))]


def test_timed_funnel_retracts_step_conversion(folder):
    funnel = StreamingTimedFunnel("a:a:a,b:b:b")
    harness = StreamingJobHarness(folder, funnel.start)
    harness.land(100, line(0), line(60, "b:b:b"))
    assert collect_sorted_rows(funnel.read(harness.target)) == [(MARCH_2, 1, 1, 1)]
    harness.land(200, line(120))
    harness.repeat_batch(1)
    assert collect_sorted_rows(funnel.read(harness.target)) == [(MARCH_2, 1, 1, 0)]


def test_timed_funnel_corrects_counts_across_batches_using_native_aggregation(folder):
    funnel = StreamingTimedFunnel("a:a:a,b:b:b")
    queries = []
    harness = StreamingJobHarness(
        folder,
        lambda lines_df, target: queries.extend(funnel.start(lines_df, target))
        or queries[-1:],
    )
    batches = [
        ([line(0), line(60, "b:b:b")], (MARCH_2, 1, 1, 1)),
        ([line(120)], (MARCH_2, 1, 1, 0)),
        ([line(130, "b:b:b"), line(5)], (MARCH_2, 1, 1, 1)),
        ([line(-5, "x:x:x")], (MARCH_1, 1, 1, 1)),
    ]
    for batch_id, (lines, expected_counts) in enumerate(batches):
        harness.land(200, *lines)
        harness.repeat_batch(batch_id)
        assert collect_sorted_rows(funnel.read(harness.target)) == [expected_counts]
    assert [
        operator["operatorName"]
        for operator in queries[0].recentProgress[0]["stateOperators"]
    ] == ["stateStoreSave"]


@pytest.mark.parametrize("kind", [StreamingSequenceFunnel, StreamingTimedFunnel])
def test_streaming_funnel_distinguishes_edge_case_ids_and_batches_within_one_run(
    folder, kind
):
    users = [
        "",
        " ",
        "null",
        '"',
        "\\",
        "\\u00e9",
        "\u00e9",
        "e\u0301",
        "\U0001f600",
        "\x00",
    ]
    for i, token in enumerate(["a:a:a", "b:b:b"]):
        write_log(
            folder, f"logs/{i}.log", [line(i, token, user=user) for user in users]
        )
    funnel = kind("a:a:a,b:b:b")
    target = StreamingJobFolder(folder / "job")
    await_all(
        funnel.start(stream_log_files(folder, "logs/*", files_per_batch=1), target)
    )
    assert collect_sorted_rows(funnel.read(target)) == [(MARCH_2, 10, 10, 10)]


@pytest.mark.parametrize("steps", ["a:a:a,b:%:b", "a:a:,a_b"])
def test_late_event_completes_sequence_and_moves_it_to_earlier_date(folder, steps):
    funnel = StreamingSequenceFunnel(steps)
    harness = StreamingJobHarness(folder, funnel.start)
    harness.land(100, line(60, "b:b:b"), line(70, "x:x:x"))
    assert collect_sorted_rows(funnel.read(harness.target)) == [(MARCH_2, 1, 0, 0)]
    harness.land(10**7, line(-60))
    assert collect_sorted_rows(funnel.read(harness.target)) == [(MARCH_1, 1, 1, 1)]


def test_visit_is_emitted_only_when_no_late_event_can_merge_it_with_another(folder):
    harness = StreamingJobHarness(folder, partial(visits.start_visits, payment="p:p:p"))
    harness.land(3600, line(0), line(3600))
    harness.wait_until(1800 + MAX_DELAY)
    assert visits.read_visits(harness.target).isEmpty()
    harness.land(1800 + MAX_DELAY, line(1800, "p:p:p", session="other"))
    harness.wait_until(2 * MAX_DELAY)
    assert collect_sorted_rows(visits.read_visits(harness.target)) == [
        ("u", at(0), at(3600), 3, True)
    ]


def test_abandonment_alert_waits_for_checkouts_within_allowed_lateness(folder):
    harness = StreamingJobHarness(
        folder, partial(visits.start_abandonment_alerts, cart="a:a:a", checkout="b:b:b")
    )
    harness.land(0, line(0, session="followed"), line(0, session="left"))
    harness.wait_until(1859 + MAX_DELAY)
    assert visits.read_abandonment_alerts(harness.target).isEmpty()
    harness.land(
        1859 + MAX_DELAY,
        line(1859, "b:b:b", session="followed"),
        line(1860, "b:b:b", session="left"),
    )
    harness.wait_until(2 * MAX_DELAY)
    assert collect_sorted_rows(visits.read_abandonment_alerts(harness.target)) == [
        ("u", "left", at(0), at(1860))
    ]


def test_cli_streams_only_new_log_files(folder):
    for name, lines in {
        "logs/a/1.log.gz": [line(0)],
        "logs/b/2.log": [line(1, "b:b:b"), line(2, user="v")],
    }.items():
        write_log(folder, name, lines)
        cli.main(
            [
                "stream-timed-funnel",
                "live",
                "logs/*",
                "--steps=a:a:a,b:b:b",
                "--data-root",
                folder.path,
            ]
        )
    assert collect_sorted_rows(
        StreamingTimedFunnel("a:a:a,b:b:b").read(
            StreamingJobFolder(folder / "streams/live")
        )
    ) == [(MARCH_2, 2, 2, 1)]
