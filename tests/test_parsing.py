"""Tests for log line and timestamp parsing. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from funnelmill.functions.times import DateRange, epoch_to_date, parse_time, time_text
from funnelmill.operators.parsing import (
    extract_fact_events,
    events_of_lines,
    parse_lines,
    to_fact_rows,
    find_invalid_fact_rows,
)
from funnelmill.schema import FACT_SCHEMA
from funnelmill.settings import overridden
from tests.helpers import create_df, make_log_line, collect_sorted_rows
from tests.odd_tables import INVALID_TIMESTAMPS


def get_rejection_reasons(spark, lines, strict=False):
    parsed_df = parse_lines(
        create_df(spark, enumerate(lines), "n int, line string"), strict
    )
    return [
        reason for _, reason in collect_sorted_rows(parsed_df.select("n", "reason"))
    ]


def test_reports_first_matching_rejection_reason(spark):
    cases = {
        "": "too_few_fields",
        "a|b|c": "too_few_fields",
        "|" * 26: "too_few_fields",
        "|" * 27: "empty_session_id",
        make_log_line(session="", time="never"): "empty_session_id",
        make_log_line(time="2016-13-45 00:00:00"): "bad_timestamp",
        make_log_line(user=""): None,
        make_log_line(session=" "): None,
        make_log_line() + "|extra|": None,
    }
    assert get_rejection_reasons(spark, cases) == list(cases.values())


def test_strict_mode_drops_trailing_empty_fields(spark):
    no_session = make_log_line(session="")
    lines = [
        no_session,
        no_session + "|",
        no_session + "|later",
        make_log_line(time=""),
    ]
    assert get_rejection_reasons(spark, lines, strict=True) == [
        "too_few_fields",
        "too_few_fields",
        None,
        "bad_timestamp",
    ]


def test_invalid_timestamps_are_rejected(spark):
    timestamps = [*INVALID_TIMESTAMPS, "0000-01-01 00:00:00"]
    assert set(
        get_rejection_reasons(spark, [make_log_line(time=ts) for ts in timestamps])
    ) == {"bad_timestamp"}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_parse_to_whole_utc_seconds_in_any_session_timezone(spark, zone):
    timestamps = [
        "1969-12-31 23:59:59.999",
        "2024-02-29 00:00:00+02:00",
        "2024-03-10 02:30:00",
        "9999-12-31 23:59:59",
    ]
    epoch_s = parse_time(col("text"))
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        parsed = collect_sorted_rows(
            create_df(spark, zip(timestamps), "text string").select(
                epoch_s, time_text(epoch_s), epoch_to_date(epoch_s)
            )
        )
    assert parsed == [
        (-1, "1969-12-31 23:59:59", date(1969, 12, 31)),
        (1709164800, "2024-02-29 00:00:00", date(2024, 2, 29)),
        (1710037800, "2024-03-10 02:30:00", date(2024, 3, 10)),
        (253402300799, "9999-12-31 23:59:59", date(9999, 12, 31)),
    ]


def test_fact_row_preserves_raw_timestamp_and_empty_token_segments(spark):
    lines_df = create_df(
        spark,
        [(make_log_line(' "u" ', time="2024-01-02 03:04:05.678", token="::e"),)],
        "line string",
    )
    assert collect_sorted_rows(to_fact_rows(events_of_lines(lines_df))) == [
        (date(2024, 1, 2), "s", ' "u" ', "2024-01-02 03:04:05.678", "::e")
    ]


def test_fact_rows_split_into_events_and_invalid_rows(spark):
    valid_row = (date(2024, 1, 2), "s", "", "2024-01-02 00:00:00", "")
    rows = [valid_row, *((*valid_row[:i], None, *valid_row[i + 1 :]) for i in range(5))]
    rows += [(valid_row[0], "", *valid_row[2:]), (*valid_row[:3], "2024-01-02", "")]
    fact_df = create_df(spark, rows, FACT_SCHEMA)
    assert collect_sorted_rows(extract_fact_events(fact_df)) == [
        ("", "s", 1704153600, "")
    ]
    assert collect_sorted_rows(
        find_invalid_fact_rows(fact_df).groupBy("reason").count()
    ) == [
        ("bad_timestamp", 1),
        ("empty_session_id", 1),
        ("null_column", 5),
    ]


@pytest.mark.parametrize(
    "day", [None, "", "2024-1-5", "20240105", "2024-02-30", "2024-01-05\n"]
)
def test_date_range_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        DateRange.parse(day, "2024-12-31")
