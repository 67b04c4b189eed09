"""Compare the iterative analyses with in-memory Python reference implementations over complete sessions."""

from collections import Counter, defaultdict

import numpy as np

from funnelmill.queries import behaviour, behaviour_sql
from funnelmill.queries.shop import PAYMENT
from tests.helpers import assert_same_rows, fetch_sql_rows
from tests.scenarios import parametrize_scenarios

START, PAID, LEFT = object(), object(), object()


def fetch_session_tokens(tables_dir):
    return [
        tokens
        for *_, tokens in fetch_sql_rows(behaviour_sql.SESSION_TOKENS, tables_dir)
    ]


def solve_absorbing_chain(paths, removed=None):
    """Return each state's visit count, probability of absorption in PAID and expected steps to absorption.

    Outgoing transitions from the ``removed`` state are dropped.
    """
    transition_counts = Counter(
        transition for path in paths for transition in zip(path, path[1:])
    )
    visits = Counter(state for path in paths for state in path[:-1])
    index = {state: i for i, state in enumerate(visits)}
    matrix = np.eye(len(index))
    direct_payment_probs = np.zeros(len(index))
    for (source, target), count in transition_counts.items():
        if source == removed or target is LEFT:
            continue
        if target is PAID:
            direct_payment_probs[index[source]] = count / visits[source]
        else:
            matrix[index[source], index[target]] -= count / visits[source]
    solution = np.linalg.solve(
        matrix, np.column_stack([direct_payment_probs, np.ones(len(index))])
    )
    return {state: (visits[state], *solution[i].tolist()) for state, i in index.items()}


@parametrize_scenarios(behaviour.conversion_probability_by_event)
def test_conversion_probabilities(outcome):
    paths = [
        (
            (*tokens[: tokens.index(PAYMENT)], PAID)
            if PAYMENT in tokens
            else (*tokens, LEFT)
        )
        for tokens in fetch_session_tokens(outcome.tables)
    ]
    expected = [
        (token, *values) for token, values in solve_absorbing_chain(paths).items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_scenarios(behaviour.channel_removal_effect)
def test_channel_removal_effects(outcome):
    paths = [
        (
            (START, *channels[: paid_flags.index(True) + 1], PAID)
            if any(paid_flags)
            else (START, *channels, LEFT)
        )
        for channels, paid_flags in fetch_sql_rows(
            behaviour_sql.USER_JOURNEYS, outcome.tables
        )
    ]
    baseline = solve_absorbing_chain(paths)
    expected = [
        (
            channel,
            touches,
            1
            - solve_absorbing_chain(paths, removed=channel)[START][1]
            / baseline[START][1],
        )
        for channel, (touches, _, _) in baseline.items()
        if channel is not START
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_scenarios(behaviour.page_importance)
def test_pagerank_scores(outcome):
    sessions = [
        pages
        for (pages,) in fetch_sql_rows(behaviour_sql.SESSION_PAGES, outcome.tables)
    ]
    index = {
        page: i for i, page in enumerate({page for pages in sessions for page in pages})
    }
    transition_counts = np.zeros((len(index), len(index)), dtype=int)
    for pages in sessions:
        for source, target in zip(pages, pages[1:]):
            transition_counts[index[source], index[target]] += source != target
    in_counts = transition_counts.sum(axis=0)
    out_counts = transition_counts.sum(axis=1)
    damped_transitions = 0.85 * transition_counts / np.maximum(out_counts, 1)[:, None]
    teleport = np.ones(len(index)) / max(len(index), 1)
    scores = teleport
    for _ in range(300):
        scores = scores @ damped_transitions
        scores = scores + (1 - scores.sum()) * teleport
    expected = zip(index, in_counts.tolist(), out_counts.tolist(), scores.tolist())
    assert_same_rows(outcome.rows, expected)


@parametrize_scenarios(behaviour.identity_stitching)
def test_identity_groups(outcome):
    devices_by_user = defaultdict(set)
    users_by_device = defaultdict(set)
    for user, device in fetch_sql_rows(behaviour_sql.USER_DEVICES, outcome.tables):
        devices_by_user[user] |= {device} - {""}
        users_by_device[device].add(user)
    expected = []
    for user in devices_by_user:
        component, reachable_users = set(), {user}
        while reachable_users != component:
            component = reachable_users
            devices = set().union(*map(devices_by_user.get, component))
            reachable_users = component.union(*map(users_by_device.get, devices))
        expected.append((user, min(component), len(component), len(devices)))
    assert_same_rows(outcome.rows, expected)


@parametrize_scenarios(behaviour.frequent_funnel_discovery)
def test_frequent_funnels(outcome):
    sessions = fetch_session_tokens(outcome.tables)

    def mine_sequential_patterns(prefix, suffixes):
        for token, support in Counter(
            token for suffix in suffixes for token in set(suffix)
        ).items():
            pattern = (*prefix, token)
            if 100 * support < 3 * len(sessions):
                continue
            if prefix:
                yield (
                    *pattern,
                    *[None] * (5 - len(pattern)),
                    support,
                    support / len(suffixes),
                )
            if len(pattern) < 5:
                yield from mine_sequential_patterns(
                    pattern,
                    [
                        suffix[suffix.index(token) + 1 :]
                        for suffix in suffixes
                        if token in suffix
                    ],
                )

    assert_same_rows(outcome.rows, mine_sequential_patterns((), sessions))
