"""Tests for the sequence and timed funnel rules across all of their implementations."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import array_join, col, expr, size, transform, unix_seconds

from funnelmill.functions.event_lists import decode_timed
from funnelmill.functions.sequence_parts import (
    sequence_depth_from_parts,
    summarize_part,
)
from funnelmill.functions.sql import register_sql_functions
from funnelmill.functions.steps import (
    sequence_depth,
    sequence_depth_by_row,
    split_steps,
    step_list,
    step_pieces,
)
from funnelmill.functions.times import DateRange
from funnelmill.operators.event_depths import (
    compute_sequence_depths_from_events,
    compute_timed_depths_from_events,
)
from funnelmill.operators.funnels import (
    with_sequence_depth,
    sequence_funnel,
    with_timed_depth,
    timed_funnel,
)
from funnelmill.operators.rollups import (
    explode_events,
    plain_rollup,
    timed_rollup,
    typed_rollup,
)
from funnelmill.queries import funnels
from funnelmill.queries.shop import (
    PURCHASE_STEPS,
    read_latest_timed_run,
    read_fact_events,
)
from funnelmill.schema import EVENT_SCHEMA
from tests.helpers import create_df, collect_sorted_rows


def depth_by_row():
    steps = split_steps(col("steps"))
    return sequence_depth_by_row(col("events"), step_pieces(steps), size(steps))


@pytest.mark.parametrize(
    ("events", "steps", "depth"),
    [
        ("a:b:view_item", "a:b:view", 1),
        ("aXb", "a_b", 1),
        ("a👍b,c", "a_b,c", 2),
        ("a,b", "a_b", 1),
        ("a,x,b", "a%b,x", 1),
        ("a", "a,a", 1),
        ("aba", "ab,ba", 1),
        ("b,a", "a,b", 1),
        ("A", "a", 0),
        ("a,b", "a,,b,,", 3),
        ("it's \\E (.*)", "it's,\\E,(.*)", 3),
        ("", ",a", 1),
        (None, ",a", 0),
    ],
)
def test_sequence_rule(spark, events, steps, depth):
    register_sql_functions(spark)
    session_df = create_df(spark, [(events, steps)], "events string, steps string")
    static_depth = sequence_depth(col("events"), step_list(steps))
    assert collect_sorted_rows(
        session_df.select(
            static_depth, depth_by_row(), expr("passes_sequence_funnel(events, steps)")
        )
    ) == [(depth, depth, depth == len(step_list(steps)))]


def test_sequence_rule_matches_regex_reference_on_random_wildcards(spark):
    rng = random.Random(3)
    cases = [
        (
            "".join(rng.choices("ab,👍", k=rng.randrange(12))),
            "".join(rng.choices("aab,,_%👍", k=7)) + "a",
        )
        for _ in range(3000)
    ]

    def compute_regex_depth(events, steps):
        regexes = [
            step.replace("_", ".").replace("%", ".*") for step in steps.split(",")
        ]
        return sum(
            bool(re.search(".*".join(regexes[: k + 1]), events))
            for k in range(len(regexes))
        )

    actual_df = create_df(spark, cases, "events string, steps string").select(
        "*", depth_by_row()
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*case, compute_regex_depth(*case)) for case in cases
    )


@pytest.mark.parametrize(
    "steps",
    ["ab,ab,ab,ab", "c%a%b,,%,ba", "a_c,bc,a_c", "b_a,c_,ab", "%", ["ab,ab", "c"]],
)
def test_sequence_depths_from_events_match_rollup(spark, either_route, steps):
    rng = random.Random(4)
    rows = [
        (
            "u",
            str(length),
            rng.randrange(8) * 1000,
            rng.choice(["ab", "ab", "ba", "abc", "x", ""]),
        )
        for length in range(1, 25)
        for _ in range(length)
    ]
    events_df = create_df(spark, rows, EVENT_SCHEMA)
    event_lists = [
        (session_id, ",".join(row[3] for row in group))
        for session_id, group in groupby(sorted(rows), lambda row: row[1])
    ]
    expected_df = with_sequence_depth(
        create_df(spark, event_lists, "session_id string, events string"), steps
    ).drop("events")
    assert collect_sorted_rows(
        compute_sequence_depths_from_events(events_df, steps).drop("user_id")
    ) == collect_sorted_rows(expected_df)


def test_long_session_missing_last_step_avoids_backtracking(spark):
    session_df = create_df(
        spark, [("a,b,c,d," * 20_000, "a,b,c_d,a,z")], "events string, steps string"
    )
    static_depth = sequence_depth(col("events"), step_list("a,b,c_d,a,z"))
    assert collect_sorted_rows(session_df.select(static_depth, depth_by_row())) == [
        (4, 4)
    ]


@pytest.mark.parametrize(
    ("events", "steps", "depth"),
    [
        ([(0, "a"), (-60, "b")], "a,b", 1),
        ([(0, "a"), (-59, "b")], "a,b", 2),
        ([(0, "a"), (0, "b")], "a,b", 2),
        ([(0, "a"), (1859, "b")], "a,b", 2),
        ([(0, "a"), (1860, "b")], "a,b", 1),
        ([(0, "a"), (1800, "b"), (3600, "c")], "a,b,c", 3),
        ([(0, "a"), (10, "b"), (3600, "a")], "a,b", 1),
        ([(0, "a"), (4000, "b"), (4001, "c")], "a,b,c", 1),
        ([(0, "a")], "a,a", 2),
        ([(0, "a:b:view_item")], "a:b:view", 0),
        ([(0, "x,a")], "a", 0),
    ],
)
def test_timed_rule(spark, events, steps, depth):
    register_sql_functions(spark)
    start = datetime(2024, 1, 1)
    encoded_events = ",".join(
        f"[{start + timedelta(seconds=offset)},{token}]" for offset, token in events
    )
    list_depths_df = with_timed_depth(
        create_df(spark, [(encoded_events, steps)], "events string, steps string"),
        steps,
    )
    event_depths_df = compute_timed_depths_from_events(
        create_df(spark, [("u", "s", *event) for event in events], EVENT_SCHEMA), steps
    )
    assert collect_sorted_rows(event_depths_df.select("depth")) == [(depth,)]
    assert collect_sorted_rows(
        list_depths_df.selectExpr(
            "depth",
            "timed_funnel_depth(events, steps)",
            "passes_timed_funnel(events, steps)",
        )
    ) == [(depth, depth, depth == len(step_list(steps)))]


def test_sql_function_matches_flags_view_on_malformed_lists(spark, odd_dir):
    register_sql_functions(spark)
    funnels.timed_funnel_flags(spark, odd_dir)
    depth_expr = f"timed_funnel_depth(events, '{','.join(PURCHASE_STEPS)}', 30)"
    assert collect_sorted_rows(
        read_latest_timed_run(spark, odd_dir).selectExpr(
            "user_id", "session_id", depth_expr
        )
    ) == collect_sorted_rows(
        spark.sql("SELECT user_id, session_id, depth FROM timed_funnel_flags")
    )


@pytest.mark.parametrize("steps", [None, "", ",,", []])
def test_funnel_requires_at_least_one_step(steps):
    with pytest.raises(ValueError):
        step_list(steps)


def test_rollup_is_keyed_by_user_and_session_and_dated_by_first_event(spark):
    midnight = 1709251200
    events = [
        ("u", "s", midnight + 60, "z"),
        ("u", "s", midnight - 60, "👍"),
        ("u", "s", midnight - 60, "＋"),
    ]
    rollup_df = plain_rollup(
        create_df(spark, [*events, ("v", "s", midnight, "a")], EVENT_SCHEMA)
    )
    assert collect_sorted_rows(rollup_df) == [
        (
            "u",
            "s",
            date(2024, 2, 29),
            "2024-02-29 00:00:00",
            "2024-03-01 00:00:00",
            "＋,👍,z",
        ),
        ("v", "s", date(2024, 3, 1), "2024-03-01 00:00:00", "2024-03-01 00:00:00", "a"),
    ]
    assert collect_sorted_rows(
        sequence_funnel(rollup_df, "z", DateRange.parse("2024-03-01", "2024-03-01"))
    ) == [(1, 0)]
    assert collect_sorted_rows(
        sequence_funnel(rollup_df, "z", DateRange.parse("2024-03-02", "2024-03-01"))
    ) == [(0, None)]


def test_decode_timed_skips_malformed_items(spark):
    # The event lists are intentionally malformed.
    timestamp = "1970-01-01 00:00:05"
    event_lists = [
        None,
        "",
        "[",
        f"[{timestamp},a",
        f"[{timestamp}],[soon,a],[{timestamp}.5,b,[c]],[{timestamp},]",
    ]
    decoded_df = create_df(
        spark, enumerate(event_lists), "n int, events string"
    ).select("n", decode_timed(col("events")))
    assert [items for _, items in collect_sorted_rows(decoded_df)] == [
        (),
        (),
        (),
        (),
        ((5, "b,[c]"), (5, "")),
    ]


def test_events_round_trip_through_timed_rollup(spark, odd_dir, either_route):
    events_df = read_fact_events(spark, odd_dir)
    decoded_df = explode_events(timed_rollup(events_df)).select(
        "user_id", "session_id", unix_seconds("ts"), "event"
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(events_df)


def test_typed_rollup_matches_text_rollups_for_both_funnels(spark, odd_dir):
    events_df = read_fact_events(spark, odd_dir)
    typed_df = typed_rollup(events_df)
    for funnel_fn, text_rollup_fn in (
        (sequence_funnel, plain_rollup),
        (timed_funnel, timed_rollup),
    ):
        assert collect_sorted_rows(
            funnel_fn(typed_df, PURCHASE_STEPS)
        ) == collect_sorted_rows(funnel_fn(text_rollup_fn(events_df), PURCHASE_STEPS))


def test_depth_from_parts_matches_full_list_including_steps_across_boundaries(spark):
    rng = random.Random(4)

    def generate_strings(alphabet, max_length, max_count):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(rng.randint(1, max_count))
        ]

    rows = [
        (generate_strings("aaé,", 9, 5), generate_strings("aé__,%", 4, 4))
        for _ in range(4000)
    ]
    patterns = col("sought")
    step_count = size("steps")
    cases_df = create_df(spark, rows, "parts array<string>, steps array<string>")
    cases_df = cases_df.withColumn("sought", step_pieces(col("steps")))
    depth_from_parts = sequence_depth_from_parts(
        transform("parts", lambda part: summarize_part(part, patterns)),
        patterns,
        step_count,
    )
    full_list_depth = sequence_depth_by_row(
        array_join("parts", ","), patterns, step_count
    )
    assert collect_sorted_rows(
        cases_df.select(
            full_list_depth.alias("whole"), depth_from_parts.alias("parts")
        ).distinct()
    ) == [(n, n) for n in range(5)]
