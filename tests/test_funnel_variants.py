"""Test the funnel variants against brute-force references, using synthetic sessions and repeated steps."""

import random
from itertools import combinations, groupby

import pytest

from funnelmill.operators import funnel_variants
from funnelmill.schema import EVENT_SCHEMA
from tests.helpers import create_df, collect_sorted_rows

TIME_LIMIT_SECONDS = 900
# Boundary values around the time limit, the epoch and the hours at which oversized sessions are split.
TIMES = [-900, -1, 0, 1, 899, 900, 2700, 3599, 3600, 3601, 4499, 4500, 7200]

pytestmark = [
    pytest.mark.parametrize("steps", [list("abab"), list("aaab")]),
    pytest.mark.usefixtures("either_route"),
]


@pytest.fixture(scope="module")
def sessions():
    rng = random.Random(6)

    def generate_session():
        timestamps = rng.sample(TIMES, rng.randint(1, 5))
        return sorted(
            (rng.choice(timestamps), rng.choice("aaaabbbx!"))
            for _ in range(rng.randint(1, 14))
        )

    return [generate_session() for _ in range(400)]


@pytest.fixture(scope="module")
def events(spark, sessions):
    return create_df(
        spark,
        [
            (f"{n:03}", "s", *event)
            for n, session in enumerate(sessions)
            for event in session
        ],
        EVENT_SCHEMA,
    )


def find_matching_subsequences(session, steps):
    """Return the event indices of every subsequence that matches the steps."""
    candidates = combinations(range(len(session)), len(steps))
    return [
        indices
        for indices in candidates
        if [session[index][1] for index in indices] == steps
    ]


def count_by_step(sessions, steps, predicate):
    return [
        sum(predicate(session, steps[:depth]) for session in sessions)
        for depth in range(1, len(steps) + 1)
    ]


def test_total_window(sessions, events, steps):
    def passes(session, step_prefix):
        return any(
            session[indices[-1]][0] - session[indices[0]][0] <= TIME_LIMIT_SECONDS
            for indices in find_matching_subsequences(session, step_prefix)
        )

    funnel_df = funnel_variants.compute_total_window_funnel(
        events, steps, TIME_LIMIT_SECONDS
    )
    assert collect_sorted_rows(funnel_df) == [
        (len(sessions), *count_by_step(sessions, steps, passes))
    ]


def test_any_order(sessions, events, steps):
    def passes(session, step_prefix):
        windows = (
            {token for ts, token in session if 0 <= ts - start <= TIME_LIMIT_SECONDS}
            for start, _ in session
        )
        return any(len(tokens & set(steps)) >= len(step_prefix) for tokens in windows)

    funnel_df = funnel_variants.compute_any_order_funnel(
        events, steps, TIME_LIMIT_SECONDS
    )
    assert collect_sorted_rows(funnel_df) == [
        (len(sessions), *count_by_step(sessions, ["a", "b"], passes))
    ]


def test_consecutive(sessions, events, steps):
    def passes(session, step_prefix):
        return "".join(step_prefix) in "".join(
            token for token, _ in groupby(token for _, token in session)
        )

    funnel_df = funnel_variants.compute_consecutive_funnel(events, steps)
    assert collect_sorted_rows(funnel_df) == [
        (len(sessions), *count_by_step(sessions, steps, passes))
    ]


def test_exclusions(sessions, events, steps):
    def passes(session, step_prefix):
        spans = (
            session[indices[0] : indices[-1]]
            for indices in find_matching_subsequences(session, step_prefix)
        )
        return any(all(token != "!" for _, token in span) for span in spans)

    def is_excluded(session, step_prefix):
        return bool(find_matching_subsequences(session, step_prefix)) and not passes(
            session, step_prefix
        )

    expected = zip(
        (1, 2, 3, 4),
        count_by_step(sessions, steps, passes),
        count_by_step(sessions, steps, is_excluded),
    )
    assert collect_sorted_rows(
        funnel_variants.compute_funnel_with_exclusions(events, steps, ["!"])
    ) == list(expected)


def test_user_step_times(sessions, events, steps):
    def iter_step_times(session):
        step_ts = min(TIMES)
        for step in steps:
            step_ts = min(
                (ts for ts, token in session if token == step and ts >= step_ts),
                default=None,
            )
            if step_ts is None:
                return
            yield step_ts

    expected = [
        (f"{n:03}", step_times)
        for n, session in enumerate(sessions)
        if (step_times := tuple(iter_step_times(session)))
    ]
    assert (
        collect_sorted_rows(funnel_variants.compute_user_step_times(events, steps))
        == expected
    )
