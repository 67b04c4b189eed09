"""Tests for the on-disk output of batch jobs, including reruns and interruptions. All log lines are synthetic."""

import gzip
from datetime import date
from itertools import groupby, pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelmill import cli
from funnelmill.functions.times import DateRange
from funnelmill.operators.parsing import events_of_lines, to_fact_rows
from funnelmill.operators.rollups import to_timed_rollup
from funnelmill.plans import fact_upkeep
from funnelmill.plans.fact_upkeep import compact_fact, merge_into_fact
from funnelmill.plans.full_run import STAGES, FullRun, ReconciliationError
from funnelmill.plans.loads import (
    BadLineError,
    load_fact,
    load_plain_rollup,
    load_timed_rollup,
)
from funnelmill.plans.reports import (
    report_sequence_funnel,
    report_sequence_requests,
    report_timed_funnel,
    report_timed_requests,
)
from funnelmill.plans.rollup_upkeep import (
    import_legacy_runs,
    restore_runs,
    upsert_timed_rollup,
)
from funnelmill.queries import upkeep, upkeep_sql
from funnelmill.queries.shop import SCHEMAS, table
from funnelmill.settings import MAX_LIST_EVENTS, overridden
from funnelmill.sources.changeovers import RowCountError
from funnelmill.sources.dated import append_by_date
from funnelmill.sources.files import Location
from funnelmill.sources.legacy import write_legacy_runs
from funnelmill.sources.logs import read_log_lines, write_log_files, write_log_parts
from tests.helpers import (
    assert_matches_sql,
    read_csv_text,
    read_data_files,
    create_df,
    make_log_line,
    collect_sorted_rows,
    stopped_at_move,
    write_log,
)

MARCH_1_LINES = [
    make_log_line(time="2024-03-01 23:59:00", token="a:a:a"),
    make_log_line("v", time="2024-03-01 08:00:00"),
    "cut|short",
]
MARCH_2_LINES = [make_log_line(time="2024-03-02 00:01:00", token="b:b:b")]


@pytest.fixture
def site(root):
    write_log(root.folder, "logs/1.log.gz", MARCH_1_LINES)
    write_log(root.folder, "logs/2.log", MARCH_2_LINES)
    return root


def test_log_file_round_trip_preserves_names_and_lines(
    spark, folder, odd_dir, either_route
):
    lines_df = table(spark, odd_dir, "raw_lines")
    write_log_files(lines_df, folder / "a folder")
    assert collect_sorted_rows(
        read_log_lines(folder / "a folder", "logs/*/*")
    ) == collect_sorted_rows(lines_df.select("file_name", "line"))


def test_write_log_files_orders_lines_and_rejects_path_traversal(spark, folder):
    schema = "file_name string, line_no bigint, line string"
    write_log_files(
        create_df(
            spark,
            [("x/y.log", 9, "last"), ("x/y.log", 2, ""), ("x/y.log", 1, "first")],
            schema,
        ),
        folder,
    )
    assert (folder / "x/y.log").read_text() == "first\n\nlast\n"
    with pytest.raises(ValueError):
        write_log_files(
            create_df(spark, [("../y.log", 1, "")], schema), folder / "inner"
        )


def test_glob_reads_only_files_whose_full_path_matches(spark, folder, as_if_huge):
    matching_files = {
        "d/_b.log.gz": ["hidden"],
        "d/.c.gz": ["dot"],
        "d/long.gz": ["\ufeffmarked", *map(str, range(200))],
    }
    files = matching_files | {
        "d/x.gz/inner.log": ["below"],
        "d/x.gz/inner.gz": ["below"],
        "d/plain.log": ["\ufeff"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    write_log_files(
        create_df(spark, rows, "file_name string, line_no bigint, line string"), folder
    )
    expected = sorted((name, line) for name, _, line in rows if name in matching_files)
    assert collect_sorted_rows(read_log_lines(folder, "*/*.gz")) == expected
    assert collect_sorted_rows(read_log_lines(folder, "d/*.log")) == [
        ("d/plain.log", "\ufeff")
    ]
    long_file_bytes = gzip.decompress(Path(folder.path, "d/long.gz").read_bytes())
    assert long_file_bytes.decode("utf-8-sig").split() == files["d/long.gz"]
    with pytest.raises(FileNotFoundError):
        read_log_lines(folder, "d/x.*")


@pytest.fixture
def only_tasks_open_files(monkeypatch):
    get_file_system = Location._system.func

    class MetadataOnlyFileSystem:
        def __init__(self, location):
            self.system = get_file_system(location)

        def __getattr__(self, method):
            assert method not in ("open", "create")
            return getattr(self.system, method)

    monkeypatch.setattr(Location, "_system", property(MetadataOnlyFileSystem))


def test_executors_concatenate_chunks_of_large_log_file(
    spark, folder, as_if_huge, only_tasks_open_files
):
    lines = ["\ufeffmarked", *map(str, range(300)), "é" * 9 * 2**20, "\ufeff\0", ""]
    rows = [
        (name, line_no, line)
        for name in ("a.log", "a.log.gz")
        for line_no, line in enumerate(lines)
    ]
    write_log_files(
        create_df(spark, rows[::-1], "file_name string, line_no bigint, line string"),
        folder,
    )
    plain_bytes, gzip_bytes = (
        Path(folder.path, name).read_bytes() for name in ("a.log", "a.log.gz")
    )
    assert (
        plain_bytes
        == gzip.decompress(gzip_bytes)
        == "".join(f"{line}\n" for line in lines).encode("utf-8-sig")
    )


def test_executors_read_hidden_files_in_place(folder, only_tasks_open_files):
    names = [
        "d/_a.log.gz",
        "d/.b.log",
        "d/_C 100%+é#[1],${x}.log",
        "d/e.log._COPYING_",
        "d/f.log",
    ]
    for name in names:
        write_log(folder, name, [name])
    assert collect_sorted_rows(read_log_lines(folder, "d/*")) == sorted(
        zip(names, names)
    )


def test_exported_lines_preserve_leading_byte_order_mark(spark, folder, as_if_huge):
    lines_df = spark.range(0, 900, 1, 1).selectExpr(
        "if(id % 2 = 0, 'a.gz', 'a') AS file_name", "'\ufeff' || id AS line"
    )
    write_log_parts(lines_df, folder)
    assert collect_sorted_rows(
        read_log_lines(folder, ["gzip", "uncompressed"]).select("line")
    ) == collect_sorted_rows(lines_df.select("line"))


@pytest.mark.parametrize("load", [load_fact, load_plain_rollup, load_timed_rollup])
def test_loads_reject_missing_or_unmatched_pattern(site, load):
    for pattern in (None, "", " ", []):
        with pytest.raises(ValueError):
            load(site, pattern)
    with pytest.raises(FileNotFoundError):
        load(site, "logs/*.misspelt")


def test_reload_overwrites_only_affected_date_partitions(site):
    load_fact(site, "logs/*")
    rows = collect_sorted_rows(site.read_fact())
    files = read_data_files(site.fact)
    load_fact(site, "logs/*.log")
    assert len(rows) == 3 and collect_sorted_rows(site.read_fact()) == rows
    assert [
        name.split("/")[0] for name in files.keys() & read_data_files(site.fact).keys()
    ] == ["event_dt=2024-03-01"]
    quarantined_df = site.quarantine("fact").read_added(
        "file_name string, line string, reason string"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("logs/1.log.gz", "cut|short", "too_few_fields")
    ]


def test_late_event_does_not_overwrite_partition_outside_reload_range(site):
    load_fact(site, "logs/*")
    write_log(
        site.folder,
        "again.log",
        [*MARCH_2_LINES, *MARCH_2_LINES, make_log_line(time="2024-03-01 01:00:00")],
    )
    load_fact(site, "again.log", dates=DateRange.parse("2024-03-02", "2024-03-09"))
    assert collect_sorted_rows(site.read_fact().groupBy("event_dt").count()) == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 2), 2),
    ]
    assert ("out_of_range",) in collect_sorted_rows(
        site.quarantine("fact").read_added("reason string")
    )


@pytest.mark.parametrize("load", [load_fact, load_plain_rollup, load_timed_rollup])
def test_strict_load_of_bad_line_reports_reason_and_publishes_nothing(site, load):
    with pytest.raises(BadLineError, match="too_few_fields in logs/1.log.gz"):
        load(site, "logs/*", strict=True)
    assert [child.name for child in site.folder.children()] == ["logs"]
    load(site, "logs/2.log", strict=True)
    assert len(read_data_files(site.folder)) == 1


def test_runs_are_isolated_and_incomplete_runs_are_ignored(site):
    load_plain_rollup(site, "logs/*", run_id=9)
    first_run_files = read_data_files(site.plain.location(9))
    load_plain_rollup(site, "logs/2.log", run_id=10)
    (site.plain.location(11) / "event_dt=2024-03-01/part-0.parquet").write_text(
        "half a file"
    )
    assert (
        site.plain.run_ids() == [9, 10]
        and site.plain.read().count() == 1
        and site.plain.read_all().count() == 3
    )
    with pytest.raises(FileNotFoundError):
        site.plain.read(11)
    with pytest.raises(FileExistsError):
        load_plain_rollup(site, "logs/2.log", run_id=9)
    load_plain_rollup(site, "logs/*", run_id=11)
    assert (
        site.plain.read().count() == 2
        and read_data_files(site.plain.location(9)) == first_run_files
    )


def test_timed_rollup_partitions_are_sorted_across_files(spark, root, shop_dir):
    write_log_parts(table(spark, shop_dir, "raw_lines"), root.folder / "logs")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_location = root.timed.location(load_timed_rollup(root, "logs/*/*"))
    partition_files = [
        sorted(partition.glob("*.parquet"))
        for partition in Path(run_location.path).glob("event_dt=*")
    ]
    assert len(partition_files) > 20 and max(map(len, partition_files)) > 1
    for files in partition_files:
        rows = pa.concat_tables(
            pq.ParquetFile(file).read(["session_min_ts", "events"]) for file in files
        )
        assert rows == rows.sort_by(
            [("session_min_ts", "ascending"), ("events", "ascending")]
        )


def test_consecutive_start_hours_have_contiguous_file_ranges(spark, larger_shop_dir):
    layout_df = upkeep.rollup_range_layout(spark, larger_shop_dir)
    assert_matches_sql(
        layout_df.drop("first_file", "last_file"),
        upkeep_sql.SESSIONS_BY_START_HOUR,
        larger_shop_dir,
    )
    hourly_rows = collect_sorted_rows(layout_df)
    assert max(row[-1] for row in hourly_rows) > 1
    for _, day_rows in groupby(hourly_rows, key=lambda row: row[:2]):
        file_ranges = [row[-2:] for row in day_rows]
        assert file_ranges[0][0] == 1 and all(
            current[0] - previous[1] in (0, 1)
            for previous, current in pairwise(file_ranges)
        )


def test_direct_parquet_read_includes_session_with_over_a_million_events(spark, root):
    events_df = spark.range(1_500_010).selectExpr(
        "'u' AS user_id",
        "string(greatest(id - 1499999, 0)) AS session_id",
        "id AS epoch_s",
        "CASE id WHEN 99999 THEN 'a' WHEN 100000 THEN 'b' WHEN 1499999 THEN 'c' ELSE 'x' END AS event",
    )
    root.plain.write_events(1, events_df)
    stored_df = spark.read.parquet(root.plain.location(1).path)
    sizes_df = stored_df.selectExpr(
        "count(DISTINCT session_id, event_dt)",
        "sum(len(events) + 1) / 2",
        "max(len(events))",
    )
    assert (
        collect_sorted_rows(sizes_df) == [(11, 1_500_010, 199_999)]
        and root.plain.read().count() == 11
    )
    assert (
        read_csv_text(
            report_sequence_funnel(root, date.min, date.max, "a_b,c,x").folder
        )
        == "11,1,1,0\n"
    )


def test_sorted_export_orders_rows_within_each_file(spark, odd_dir):
    files = upkeep.rollup_sorted_export(spark, odd_dir).inputFiles()
    positions_by_file = [
        pq.ParquetFile(file.removeprefix("file://")).read()["sort_position"].to_pylist()
        for file in files
    ]
    assert len(files) > 20 and all(
        positions == sorted(positions) for positions in positions_by_file
    )


@pytest.mark.parametrize(
    ("load", "report"),
    [
        (load_plain_rollup, report_sequence_funnel),
        (load_timed_rollup, report_timed_funnel),
    ],
)
def test_reports_write_csv_to_new_folders(site, load, report):
    load(site, "logs/*", run_id=1)
    load(site, "logs/1.log.gz", run_id=2)
    assert (
        read_csv_text(
            report(site, "2024-03-01", "2024-03-01", "a:a:a,b:b:b", run_id=1).folder
        )
        == "2,1,1\n"
    )
    assert (
        read_csv_text(report(site, "2024-03-01", "2024-03-01", "a:a:a,b:b:b").folder)
        == "2,1,0\n"
    )
    assert (
        read_csv_text(report(site, "2023-01-01", "2023-12-31", "a:a:a,b:b:b").folder)
        == "0,,\n"
    )
    report_with_header = report(site, "2024-03-01", "2024-03-01", "a:a:a", header=True)
    assert read_csv_text(
        report_with_header.folder
    ) == "total_events,funnel_step1\n2,1\n" and collect_sorted_rows(
        report_with_header.rows
    ) == [
        (2, 1)
    ]
    for invalid_args in [
        ("", "2024-03-01", "a"),
        ("2024-03-01", "2024-02-30", "a"),
        ("2024-03-01", "2024-03-01", ","),
    ]:
        with pytest.raises(ValueError):
            report(site, *invalid_args)


@pytest.mark.parametrize(
    ("form", "load", "report"),
    [
        ("plain", load_plain_rollup, report_sequence_funnel),
        ("timed", load_timed_rollup, report_timed_funnel),
    ],
)
def test_oversized_session_is_split_across_rows_and_still_counted(
    site, form, load, report
):
    write_log(site.folder, "logs/monitor.log", MARCH_2_LINES * 30)
    runs = getattr(site, form)
    load(site, "logs/*", run_id=1)
    with overridden(site.spark, {MAX_LIST_EVENTS.key: 20}):
        load(site, "logs/*", run_id=2)
    assert collect_sorted_rows(runs.pieces(2).select("user_id", "piece", "pieces")) == [
        ("u", 1, 2),
        ("u", 2, 2),
        ("v", 1, 1),
    ]
    assert runs.pieces(1).dtypes == runs.pieces(2).dtypes
    assert (
        collect_sorted_rows(runs.read(2))
        == collect_sorted_rows(runs.read(1))
        == collect_sorted_rows(runs.read_all().where("run_id = 2").drop("run_id"))
    )
    assert (
        read_csv_text(report(site, "2024-03-01", "2024-03-01", "a:a:a,b:b:b").folder)
        == "2,1,1\n"
    )
    assert (
        read_csv_text(report(site, "2024-03-02", "2024-03-02", "a:a:a,b:b:b").folder)
        == "0,,\n"
    )


def test_read_prunes_partitions_by_run_and_date(spark, root, odd_dir):
    root.plain.write_runs(table(spark, odd_dir, "rollup_plain"))
    files = root.plain.read(
        1000, DateRange.parse("2024-02-10", "2024-02-11")
    ).inputFiles()
    assert {"/".join(file.split("/")[-3:-1]) for file in files} == {
        "run_id=1000/event_dt=2024-02-10",
        "run_id=1000/event_dt=2024-02-11",
    }


def test_each_request_is_reported_or_quarantined_with_reason(spark, site):
    load_plain_rollup(site, "logs/*")
    date_range = ("2024-03-01", "2024-03-01")
    requests = [
        (1, *date_range, "a:a:a,b:b:b,c"),
        (2, *date_range, "a,b", 404),
        (3, *date_range, ","),
        (4, "2024-3-1", date_range[1], "a"),
    ]
    report = report_sequence_requests(
        site, create_df(spark, requests, SCHEMAS["funnel_requests"])
    )
    assert [
        read_csv_text(folder) for folder in report.folder.children("request_id=")
    ] == ["2,1,1,0\n", "0,,\n"]
    quarantined_df = site.quarantine("sequence_requests").read_added(
        "request_id bigint, reason string"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (3, "no_steps"),
        (4, "bad_start_date"),
    ]


@pytest.mark.parametrize(
    ("load", "report"),
    [
        (load_plain_rollup, report_sequence_requests),
        (load_timed_rollup, report_timed_requests),
    ],
)
def test_request_reports_count_session_split_across_rows(spark, site, load, report):
    write_log(
        site.folder,
        "logs/monitor.log",
        [make_log_line(time="2024-03-02 00:00:30", token="a:a:a")] * 30,
    )
    with overridden(spark, {MAX_LIST_EVENTS.key: 20}):
        load(site, "logs/*")
    request_df = create_df(
        spark,
        [(1, "2024-03-01", "2024-03-01", "a:a:a,b:b:b")],
        SCHEMAS["funnel_requests"],
    )
    assert read_csv_text(report(site, request_df).folder / "request_id=1") == "2,1,1\n"


def test_interrupted_merge_retry_is_idempotent_and_append_only(site):
    load_fact(site, "logs/1.log.gz")
    original_files = read_data_files(site.fact)
    write_log(
        site.folder, "logs/3.log", [make_log_line(time="2024-03-05 00:00:00")] * 2
    )
    lines_df = read_log_lines(site.folder, "logs/*")
    with stopped_at_move(2):
        merge_into_fact(site, lines_df)
    merge_into_fact(site, lines_df)
    merged_files = read_data_files(site.fact)
    merge_into_fact(site, lines_df)
    assert site.read_fact().count() == 4 and len(merged_files) == 3
    assert (
        original_files.items() <= merged_files.items()
        and read_data_files(site.fact) == merged_files
    )


def test_compaction_preserves_row_counts(spark, odd_dir):
    result_df = upkeep.fact_compaction(spark, odd_dir)
    assert_matches_sql(
        result_df.drop("files_before", "files_after"),
        upkeep_sql.FACT_ROWS_PER_DATE,
        odd_dir,
    )
    assert collect_sorted_rows(
        result_df.selectExpr(
            "max(files_before)", "min(files_after)", "max(files_after)"
        )
    ) == [(3, 1, 1)]


@pytest.fixture
def fragmented(site):
    load_fact(site, "logs/*")
    for _ in range(3):
        append_by_date(site.read_fact(), site.fact)
    return site


def test_compaction_splits_partition_of_identical_rows_by_size(spark, root):
    duplicates_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "DATE '2024-03-01' AS event_dt",
        "'s' AS session_id",
        "'u' AS user_id",
        "'t' AS event_ts",
        "'e' AS event",
    )
    for _ in range(4):
        append_by_date(duplicates_df, root.fact)
    target_file_bytes = sum(map(len, read_data_files(root.fact).values())) // 2
    assert collect_sorted_rows(compact_fact(root, file_bytes=target_file_bytes)) == [
        (date(2024, 3, 1), 4, 2)
    ]
    row_counts = collect_sorted_rows(
        root.read_fact().groupBy("_metadata.file_name").count().select("count")
    )
    assert all(35_000 < row_count < 45_000 for (row_count,) in row_counts)


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(
    fragmented, monkeypatch
):
    original_files = read_data_files(fragmented.fact)
    original_rewrite = fact_upkeep._rewrite
    monkeypatch.setattr(
        fact_upkeep,
        "_rewrite",
        lambda fact_df, *args: original_rewrite(fact_df.where("user_id = 'u'"), *args),
    )
    with pytest.raises(RowCountError):
        compact_fact(fragmented)
    assert read_data_files(fragmented.fact) == original_files


WRITERS = {
    "load": lambda root: load_fact(root, "logs/*"),
    "merge": lambda root: merge_into_fact(root, read_log_lines(root.folder, "logs/*")),
    "compaction": compact_fact,
}


@pytest.mark.parametrize(
    ("rename", "writer"), [(1, "load"), *product(range(2, 6), WRITERS), (6, "merge")]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(site, rename, writer):
    write_log(
        site.folder,
        "logs/3.log",
        [make_log_line("w", time=f"2024-03-0{day} 12:00:00") for day in (1, 2)],
    )
    for pattern in ("logs/[12]*", "logs/3*"):
        append_by_date(
            to_fact_rows(events_of_lines(read_log_lines(site.folder, pattern))),
            site.fact,
        )
    expected_rows = collect_sorted_rows(site.read_fact())
    with stopped_at_move(rename):
        compact_fact(site)
    assert collect_sorted_rows(site.read_fact()) == expected_rows
    WRITERS[writer](site)
    assert collect_sorted_rows(site.read_fact()) == expected_rows
    assert [
        files_after for *_, files_after in collect_sorted_rows(compact_fact(site))
    ] == [1, 1]
    assert collect_sorted_rows(site.read_fact()) == expected_rows


def test_upsert_moves_session_to_new_date_partition_idempotently(site):
    load_timed_rollup(site, "logs/2.log", run_id=1)
    for _ in range(2):
        upsert_timed_rollup(
            site, read_log_lines(site.folder, "logs/1.log.gz"), run_id=2
        )
    assert collect_sorted_rows(
        site.timed.read().select("user_id", "event_dt", "events", "status")
    ) == [
        (
            "u",
            date(2024, 3, 1),
            "[2024-03-01 23:59:00,a:a:a],[2024-03-02 00:01:00,b:b:b]",
            "updated",
        ),
        ("v", date(2024, 3, 1), "[2024-03-01 08:00:00,a:b:c]", "inserted"),
    ]


def test_successive_upserts_split_session_once_it_exceeds_event_limit(spark, root):
    batches = [MARCH_2_LINES * 6, MARCH_1_LINES * 6, [make_log_line("w")]]
    for run_id, lines in enumerate(batches, 1):
        write_log(root.folder, f"logs/{run_id}.log", lines)
        with overridden(spark, {MAX_LIST_EVENTS.key: 10}):
            upsert_timed_rollup(
                root, read_log_lines(root.folder, f"logs/{run_id}.log"), run_id
            )
    assert [
        root.timed.pieces(run_id).where("user_id = 'u'").count() for run_id in (1, 2, 3)
    ] == [1, 2, 2]
    statuses_df = (
        root.timed.read_all().where("user_id = 'u'").select("run_id", "status")
    )
    assert collect_sorted_rows(statuses_df) == [
        (1, "inserted"),
        (2, "updated"),
        (3, "kept"),
    ]
    assert collect_sorted_rows(
        root.timed.read(3).drop("status")
    ) == collect_sorted_rows(root.timed.read(load_timed_rollup(root, "logs/*")))


def test_restore_runs_omits_unused_added_columns(spark, root, odd_dir):
    restore_runs(root.plain, table(spark, odd_dir, "rollup_plain"))
    assert [
        "platform" in root.plain.read(run_id).columns for run_id in root.plain.run_ids()
    ] == [False, False, True]


def test_legacy_import_loads_or_quarantines_each_row_exactly_once(spark, root, odd_dir):
    legacy_df = table(spark, odd_dir, "rollup_legacy")
    legacy_dir = root.folder / "old"
    write_legacy_runs(legacy_df, legacy_dir)
    assert [run_dir.name for run_dir in legacy_dir.children()] == [
        "1000",
        "20000",
        "900",
    ]
    for _ in range(2):
        import_legacy_runs(root, legacy_dir)
    quarantined_df = root.quarantine("legacy_import").read_added(
        SCHEMAS["rollup_legacy"]
    )
    assert quarantined_df.count() > 0 and quarantined_df.exceptAll(legacy_df).isEmpty()
    assert (
        spark.read.parquet(root.timed.folder.path).count() + quarantined_df.count()
        == legacy_df.count()
    )


def test_plain_legacy_import_swaps_ids_and_preserves_event_lists(spark, root, odd_dir):
    plain_df = table(spark, odd_dir, "rollup_plain").drop("platform")
    write_legacy_runs(
        plain_df.toDF("run_id", "session_id", "user_id", *plain_df.columns[3:]),
        root.folder / "old",
    )
    cli.main(
        [
            "import-legacy",
            "--plain",
            (root.folder / "old").path,
            "--data-root",
            root.folder.path,
        ]
    )
    assert collect_sorted_rows(root.plain.read_all()) == collect_sorted_rows(plain_df)


def test_resumed_run_skips_completed_stages(site):
    assert FullRun(site, "logs/*", 7, "a:a:a,b:b:b").advance(
        stop_after="plain_rollup"
    ) == ["fact", "plain_rollup"]
    original_files = read_data_files(site.folder)
    resumed_run = FullRun(site, "logs/*", 7, "a:a:a,b:b:b")
    assert resumed_run.completed() == list(
        STAGES[:2]
    ) and resumed_run.advance() == list(STAGES[2:])
    assert collect_sorted_rows(resumed_run.finish().rows) == [
        (date(2024, 3, 1), 2, 2, 3, 1, 1),
        (date(2024, 3, 2), 1, 0, 0, 0, 0),
    ]
    assert original_files.items() <= read_data_files(
        site.folder
    ).items() and site.reports("control_totals").has(7)
    assert read_csv_text(site.reports("timed_funnel").location(7)) == "2,1,1\n"


def test_single_date_run_preserves_overnight_sessions_and_other_partitions(site):
    load_fact(site, "logs/1.log.gz")
    overnight_lines = [
        make_log_line("w", "s", "2024-03-02 23:59:00", "a:a:a"),
        make_log_line("w", "s", "2024-03-03 00:01:00"),
    ]
    write_log(
        site.folder,
        "today.log",
        [*MARCH_2_LINES, make_log_line(time="2024-03-01 01:00:00"), *overnight_lines],
    )
    run = FullRun(
        site,
        "today.log",
        7,
        "a:a:a,a:b:c",
        only_dates=DateRange.parse("2024-03-02", "2024-03-02"),
    )
    assert collect_sorted_rows(run.finish().rows) == [(date(2024, 3, 2), 2, 1, 2, 1, 1)]
    assert collect_sorted_rows(site.plain.read().select("user_id", "events")) == [
        ("w", "a:a:a,a:b:c")
    ]
    assert collect_sorted_rows(site.read_fact().groupBy("event_dt").count()) == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 2), 2),
    ]


def test_run_fails_when_outputs_do_not_reconcile(site):
    run = FullRun(site, "logs/*", 7, "a:a:a")
    run.advance(stop_after="fact")
    write_log(site.folder, "logs/landed-meanwhile.log", MARCH_2_LINES)
    with pytest.raises(ReconciliationError):
        run.finish()


def test_cli_builds_report_from_logs(site, capsys):
    def run_cli(*args):
        cli.main([*args, "--data-root", site.folder.path])
        return capsys.readouterr().out.partition("\n")[0]

    assert run_cli("rollup-timed", "logs/*.gz", "logs/*.log", "--run-id=5") == "5"
    funnel_args = (
        "timed-funnel",
        "--start-date=2024-03-01",
        "--end-date=2024-03-02",
        "--steps=a:a:a,b:b:b",
    )
    assert read_csv_text(Location(site.spark, run_cli(*funnel_args))) == "2,1,1\n"
    assert (
        read_csv_text(Location(site.spark, run_cli(*funnel_args, "--window-minutes=1")))
        == "2,1,0\n"
    )
    with pytest.raises(SystemExit):
        run_cli(*funnel_args[:-1])
    with pytest.raises(SystemExit, match="no complete run 404"):
        run_cli(*funnel_args, "--run-id=404")


def test_cli_maintenance_commands_keep_tables_consistent(site):
    commands = [
        "load-fact logs/1.log.gz --only-dates 2024-03-01 2024-03-01",
        "merge-fact logs/*",
        "compact-fact",
        "backfill-rollup --run-id 1",
        "upsert-rollup 1 logs/1.log.gz",
        "upsert-rollup 2 logs/2.log",
    ]
    for command in commands:
        cli.main([*command.split(), "--data-root", site.folder.path])
    assert site.read_fact().count() == 3
    assert collect_sorted_rows(
        to_timed_rollup(site.typed.read())
    ) == collect_sorted_rows(site.timed.read().drop("status"))


def test_reports_read_specified_rollup_folder(site, capsys):
    def run_cli(command):
        cli.main([*command.split(), "--data-root", site.folder.path])
        return Location(site.spark, capsys.readouterr().out.partition("\n")[0])

    for command in (
        "load-fact logs",
        "backfill-rollup --run-id 1",
        "stream-rollup live logs/*",
        "compact-rollup live",
    ):
        run_cli(command)
    options = (
        "--start-date 2024-03-01 --end-date 2024-03-01 --steps a:a:a,b:b:b --rollup"
    )
    rollup_paths = ("rollups/typed", "rollups/typed/run_id=1", "streams/live/table")
    for funnel_type, rollup_path in product(("sequence", "timed"), rollup_paths):
        assert (
            read_csv_text(run_cli(f"{funnel_type}-funnel {options} {rollup_path}"))
            == "2,1,1\n"
        )
    for invalid_path in ("logs", "fact_events", "nowhere", "quarantine/fact"):
        with pytest.raises(SystemExit, match="no complete|no rollup"):
            run_cli(f"timed-funnel {options} {invalid_path}")
