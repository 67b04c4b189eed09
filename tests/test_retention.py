"""Tests for expiry, user erasure and quarantine replay, including interrupted runs. All log lines are synthetic."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelmill import cli
from funnelmill.plans.fact_upkeep import compact_fact, replay_quarantine
from funnelmill.plans.loads import load_fact, load_timed_rollup
from funnelmill.plans.retention import erase_users, expire_dates, read_token_history
from funnelmill.schema import FACT_SCHEMA
from funnelmill.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS, overridden
from funnelmill.sources.dated import append_by_date
from tests.helpers import (
    read_data_files,
    create_df,
    make_log_line,
    get_physical_plan,
    collect_sorted_rows,
    stopped_at_move,
    write_log,
)

VISITS = [("ann", 1), ("bob", 1), ("ann", 2), ("bob", 3)]
MALFORMED_TIMESTAMPS = [
    "2024-3-3 10:00:00",
    " 2024-03-04T10:00:00.5",
    "2024-02-30 10:00:00",
]


@pytest.fixture
def site(root):
    lines = [
        make_log_line(user, time=f"2024-03-0{day} 10:00:00") for user, day in VISITS
    ]
    write_log(
        root.folder,
        "logs/1.log",
        lines + [make_log_line("eve", time=ts) for ts in MALFORMED_TIMESTAMPS * 2],
    )
    load_fact(root, "logs")
    return root


@pytest.fixture
def retired(root):
    return root.folder / "retired"


def read_stored_user_ids(folder):
    files = Path(folder.path).rglob("*.parquet")
    return {
        user
        for file in files
        for user in pq.ParquetFile(file).read(["user_id"])["user_id"].to_pylist()
    }


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_expiry_preserves_token_counts(site, retired, rename):
    counts = [
        (date(2024, 3, day), "a:b:c", count, count, count)
        for day, count in ((1, 2), (2, 1), (3, 1))
    ]
    files_before = read_data_files(site.fact)
    with stopped_at_move(rename):
        expire_dates(site, "2024-03-03", retired)
    assert collect_sorted_rows(read_token_history(site).drop("archived")) == counts
    expire_dates(site, "2024-03-03", retired)
    assert collect_sorted_rows(read_token_history(site)) == [
        (*row, archived) for row, archived in zip(counts, (True, True, False))
    ]
    assert (
        read_stored_user_ids(site.fact) == {"bob"}
        and read_data_files(site.fact).items() <= files_before.items()
    )


def write_fact_rows(root, rows):
    """Append synthetic fact rows built from (date, user, session, token) tuples."""
    fact_rows = [(day, session, user, "", token) for day, user, session, token in rows]
    append_by_date(create_df(root.spark, fact_rows, FACT_SCHEMA), root.fact)


def get_user_shuffles(df):
    """Return the partitioning key and partition count of each shuffle whose key includes user_id."""
    shuffles = re.findall(
        r"hashpartitioning\((.*?), (\d+)\)", re.sub(r"#\d+", "", get_physical_plan(df))
    )
    return [
        (key, int(num_partitions))
        for key, num_partitions in shuffles
        if "user_id" in key
    ]


@pytest.mark.parametrize("rows", [1000, 2000])
def test_token_counts_shuffle_ids_once_into_bounded_partitions(spark, root, rows):
    day = date(2024, 3, 1)
    write_fact_rows(root, [(day, str(i // 4), str(i // 2), "a") for i in range(rows)])
    with overridden(spark, {MAX_GROUP_ROWS.key: 50, MAX_TASK_ROWS.key: 100}):
        history_df = read_token_history(root)
    assert get_user_shuffles(history_df) == [("event_dt, user_id", rows // 100)]
    assert collect_sorted_rows(history_df) == [
        (day, "a", rows, rows // 2, rows // 4, False)
    ]


def test_token_count_sort_partitions_are_not_coalesced(site):
    assert "REPARTITION_BY_NUM" in get_physical_plan(read_token_history(site))


def test_token_counts_partition_a_skewed_user_by_session(root, as_if_huge):
    day = date(2024, 3, 1)
    write_fact_rows(
        root,
        [(day, "kiosk", str(i // 2), "a") for i in range(100)]
        + [(day, "ann", "0", "a")],
    )
    history_df = read_token_history(root)
    assert any("session_id" in key for key, _ in get_user_shuffles(history_df))
    assert collect_sorted_rows(history_df) == [(day, "a", 101, 51, 2, False)]


def test_expiry_counts_handle_null_empty_and_duplicate_ids(root, retired, either_route):
    days = (None, date(2024, 3, 1), date(2024, 3, 2))
    tokens = (None, "", "a")
    ids = [
        (user, session)
        for user in (None, "", "ann", "Ann")
        for session in (None, "", "s", "s", "t")
    ]
    write_fact_rows(
        root,
        [
            (day, *pair, token)
            for day in days
            for token in tokens
            for pair in [*ids, ("bob", None)]
        ],
    )
    write_fact_rows(root, [(day, None, None, "b") for day in days])
    expire_dates(root, days[2], retired)
    counts = [*((token, 21, 6, 3) for token in tokens), ("b", 1, 0, 0)]
    assert collect_sorted_rows(read_token_history(root)) == [
        (day, *row, day == days[1]) for day in days for row in counts
    ]


@pytest.mark.parametrize("first_kept", [None, "", "2024-02-30"])
def test_expiry_rejects_invalid_dates(root, retired, first_kept):
    with pytest.raises(ValueError):
        expire_dates(root, first_kept, retired)


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_replay_keeps_every_line_in_fact_table_or_quarantine(site, rename):
    files_before = read_data_files(site.fact)
    with stopped_at_move(rename):
        replay_quarantine(site)
    assert site.read_fact().count() == (4 if rename == 1 else 8)
    cli.main(["replay-quarantine", "--data-root", site.folder.path])
    replayed_df = site.read_fact().where("user_id = 'eve'").groupBy("event_ts").count()
    assert collect_sorted_rows(replayed_df) == [
        ("2024-03-03 10:00:00", 2),
        ("2024-03-04 10:00:00.5", 2),
    ]
    quarantined_row = (
        "logs/1.log",
        make_log_line("eve", time=MALFORMED_TIMESTAMPS[2]),
        "bad_timestamp",
    )
    assert (
        collect_sorted_rows(site.quarantine("fact").read_lines())
        == [quarantined_row] * 2
    )
    assert files_before.items() <= read_data_files(site.fact).items()


def test_file_loaded_twice_is_replayed_once(site):
    load_fact(site, "logs")
    replay_quarantine(site)
    assert (
        site.read_fact().count() == 8
        and site.quarantine("fact").read_lines().count() == 2
    )


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_erasure_preserves_other_users(spark, site, retired, rename):
    requests_df = create_df(spark, [("ann",)], "user_id string")
    retained_rows = collect_sorted_rows(site.read_fact().where("user_id = 'bob'"))
    with stopped_at_move(rename):
        erase_users(site, requests_df, retired)
    assert (
        collect_sorted_rows(site.read_fact().where("user_id = 'bob'")) == retained_rows
    )
    erase_users(site, requests_df, retired)
    assert collect_sorted_rows(
        site.read_fact()
    ) == retained_rows and read_stored_user_ids(site.fact) == {"bob"}


def test_erasure_removes_all_copies_from_stores_without_deleting_files(
    spark, site, retired
):
    append_by_date(site.read_fact(), site.fact)
    compact_fact(site)
    load_timed_rollup(site, "logs", run_id=1)
    site.read_fact().write.parquet(
        (site.timed.location(2) / "event_dt=2024-03-01").path
    )
    unaffected_files = read_data_files(site.fact / "event_dt=2024-03-03")
    create_df(
        spark, [("ann",), ("Bob",), ("",), (None,)], "user_id string"
    ).write.parquet((site.folder / "asked").path)
    path_args = ["--retire-to", retired.path, "--data-root", site.folder.path]
    command = ["erase-users", (site.folder / "asked").path, *path_args]

    cli.main(command)
    assert (
        read_stored_user_ids(site.fact)
        == read_stored_user_ids(site.timed.folder)
        == {"bob"}
    )
    assert (
        "ann" in read_stored_user_ids(retired)
        and read_data_files(site.fact / "event_dt=2024-03-03") == unaffected_files
    )
    assert site.quarantine("erasure").read_added("reason string").count() == 2
    files_before_rerun = read_data_files(site.fact), read_data_files(site.timed.folder)
    cli.main(command)
    assert (
        read_data_files(site.fact),
        read_data_files(site.timed.folder),
    ) == files_before_rerun
