"""Edge case tests for the analysis operators, using small synthetic sessions."""

from datetime import date, timedelta

import pytest

from funnelmill.functions.times import DAY, HOUR, WEEK
from funnelmill.operators import (
    audience,
    funnel_statistics,
    funnel_variants,
    merchandising,
    paths,
)
from funnelmill.schema import EVENT_SCHEMA
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows


def create_single_session_df(spark, *events):
    return create_df(
        spark, [("u", "s", ts, token) for ts, token in events], EVENT_SCHEMA
    )


def test_paths_are_compared_as_strings_without_truncation(spark, either_route):
    long_path = ["there", "back"] * 200
    sessions = [["a > b"], ["a", "a", "b"], ["c"], long_path, long_path, long_path]
    rows = [
        ("u", str(n), ts, token)
        for n, tokens in enumerate(sessions)
        for ts, token in enumerate(tokens)
    ]
    assert collect_sorted_rows(
        paths.find_top_paths(create_df(spark, rows, EVENT_SCHEMA), count=2)
    ) == [
        (1, " > ".join(long_path), 3, 3 / 6),
        (2, "a > b", 2, 2 / 6),
    ]


def test_later_attempt_can_convert_after_first_exceeds_window(spark):
    session_df = create_single_session_df(
        spark, (0, "a"), (90, "b"), (100, "a"), (150, "b"), (200, "c")
    )
    assert collect_sorted_rows(
        funnel_variants.compute_total_window_funnel(session_df, "a,b,c", 100)
    ) == [(1, 1, 1, 1)]
    assert collect_sorted_rows(
        funnel_variants.compute_total_window_funnel(session_df, "a,b,c", 99)
    ) == [(1, 1, 1, 0)]
    assert collect_sorted_rows(
        funnel_variants.compute_any_order_funnel(session_df, "c,b,a", 100)
    ) == [(1, 1, 1, 1)]


def test_consecutive_funnel_match_can_overlap_failed_attempt(spark):
    session_df = create_single_session_df(spark, *enumerate("ababbac"))
    assert collect_sorted_rows(
        funnel_variants.compute_consecutive_funnel(session_df, "a,b,a,c")
    ) == [(1, 1, 1, 1, 1)]


def test_exclusion_event_only_excludes_matches_that_span_it(spark):
    session_df = create_single_session_df(spark, *enumerate("!ab!c"))
    assert collect_sorted_rows(
        funnel_variants.compute_funnel_with_exclusions(session_df, "a,b,c", ["!"])
    ) == [(1, 1, 0), (2, 1, 0), (3, 0, 1)]
    with pytest.raises(ValueError):
        funnel_variants.compute_funnel_with_exclusions(session_df, "a,b", ["b"])


def test_anonymous_events_resolve_to_person_by_device(spark):
    user_devices = [
        ("", "phone"),
        ("ann", "phone"),
        ("ann", "laptop"),
        ("work", "laptop"),
        ("", "ann"),
        ("", ""),
    ]
    events_df = create_df(
        spark,
        [(user, "s", 0, "e", device) for user, device in user_devices],
        f"{EVENT_SCHEMA}, device_id string",
    )
    resolved_df = audience.resolve_person_ids(
        events_df, audience.device_groups(events_df)
    )
    assert collect_sorted_rows(resolved_df.groupBy("user_id", "user_ids").count()) == [
        ("device ann", 0, 1),
        ("user ann", 2, 4),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            funnel_variants.compute_user_funnel(resolved_df, "e", by=["user_ids"])
        )
    ] == [(0, 1), (2, 1)]


@pytest.mark.parametrize("weeks_later", [0, 52])
def test_unconverted_users_are_right_censored_at_end_of_data(spark, weeks_later):
    event_times_by_user = {
        "quick": (0, 1),
        "slow": (0, 2 * DAY),
        "never": (0,),
        "newcomer": (2 * DAY,),
        "wrong clock": (300 * WEEK,),
    }
    rows = [
        (user, "s", ts + weeks_later * WEEK, token)
        for user, times in event_times_by_user.items()
        for ts, token in zip(times, ("cart", "pay"))
    ]
    week_start = date(1969, 12, 29) + timedelta(weeks=weeks_later)
    assert collect_sorted_rows(
        funnel_statistics.compute_days_to_convert(
            create_df(spark, rows, EVENT_SCHEMA), "cart", "pay"
        )
    ) == [
        (week_start, 0, 1, 1, 4, 1 / 4, None),
        (week_start, 2, 1, 1, 2, 1 - 3 / 4 * 1 / 2, None),
        (week_start + timedelta(weeks=300), None, None, None, None, None, 1),
    ]


def test_week_over_week_traffic_mix_shift_has_no_rate_effect(spark):
    channels_by_week = [["good", "bad"], ["good", "bad", "bad", "bad"], ["good"]]
    rows = [
        ("u", f"{week}-{i}", week * WEEK, token, channel)
        for week, channels in enumerate(channels_by_week)
        for i, channel in enumerate(channels)
        for token in ("ab" if channel == "good" else "a")
    ]
    events_df = create_df(spark, rows, f"{EVENT_SCHEMA}, channel string")
    decomposition_df = funnel_statistics.decompose_conversion_change(
        events_df, "a,b", ["channel"]
    )
    effects = [
        row[1:]
        for row in collect_sorted_rows(
            decomposition_df.groupBy("week_start").sum("rate_effect", "mix_effect")
        )
    ]
    assert effects == [(None, None), (0, 1 / 4 - 1 / 2), (0, 1 - 1 / 4)]


def test_cart_excludes_items_removed_after_last_add(spark):
    events_by_price = {
        "1": ["add"],
        "20": ["add", "remove"],
        "300": ["add", "remove", "add"],
        "4000": ["remove"],
    }
    rows = [
        ("u", "s", *event, price, price)
        for price, tokens in events_by_price.items()
        for event in enumerate(tokens)
    ]
    events_df = create_df(spark, rows, f"{EVENT_SCHEMA}, item string, amount string")
    carts_df = merchandising.compute_cart_value_by_depth(events_df, "add,pay", "remove")
    assert collect_sorted_rows(
        carts_df.select("carts", "items", "removed_items", "value_cents")
    ) == [(1, 2, 1, 30_100)]


def test_sessions_clustered_by_user_widen_error_margin(spark):
    rows = [
        (user, str(n), events)
        for user, events in (("buyer", "a,b"), ("browser", "a"))
        for n in range(50)
    ]
    rollup_df = create_df(
        spark, rows, "user_id string, session_id string, events string"
    )
    margins_df = funnel_statistics.compute_hop_error_margins(rollup_df, "a,b")
    assert_same_rows(
        collect_sorted_rows(margins_df), [(2, 2, 100, 50, 0.5, 1.96 * 0.5, 1.96 * 0.05)]
    )


def test_outcome_is_attributed_to_latest_search_without_lookback_limit(spark):
    events = [
        (0, "buy", ""),
        (5, "search", "lamp"),
        (9, "search", "desk"),
        (HOUR, "view", ""),
        (3 * HOUR, "buy", ""),
    ]
    session_df = create_df(
        spark,
        [("u", "s", *event) for event in events],
        f"{EVENT_SCHEMA}, search_text string",
    )
    outcomes_df = merchandising.compute_search_outcomes(
        session_df, "search", viewed="view", bought="buy"
    )
    assert collect_sorted_rows(outcomes_df) == [("desk", 1, 1, 1), ("lamp", 1, 0, 0)]
