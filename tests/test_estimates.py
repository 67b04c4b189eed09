"""Check that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array, array_compact, col, explode, when

from funnelmill.operators import approximate
from funnelmill.queries import behaviour_sql, estimates, estimates_sql
from funnelmill.queries.shop import read_latest_plain_run
from tests.helpers import collect_sorted_rows, fetch_sql_rows
from tests.scenarios import parametrize_scenarios


@parametrize_scenarios(estimates.approx_funnel_users)
def test_users_per_period_are_within_five_percent(outcome):
    estimated = outcome.rows
    exact = fetch_sql_rows(estimates_sql.EXACT_FUNNEL_USERS, outcome.tables)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, session_count, estimated_users), (*_, exact_users) in zip(
        estimated, exact
    ):
        assert abs(estimated_users - exact_users) <= (
            max(2, 0.05 * exact_users) if session_count else 0
        )


@parametrize_scenarios(estimates.approx_audience_overlap)
def test_audience_overlap_error_is_within_five_percent_of_union_size(outcome):
    audiences = {
        token: set(users)
        for token, users in fetch_sql_rows(estimates_sql.TOP_AUDIENCES, outcome.tables)
    }
    estimated = outcome.rows
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in estimated:
        tolerance = max(2, 0.05 * len(audiences[a] | audiences[b]))
        assert abs(union_size - len(audiences[a] | audiences[b])) <= tolerance
        assert abs(intersection_size - len(audiences[a] & audiences[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_audience_overlap_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    tokens = array_compact(
        array(when(col("id") < 200_000, "a"), when(col("id") >= 150_000, "b"))
    )
    events_df = spark.range(300_000).select(
        col("id").cast("string").alias("user_id"), explode(tokens).alias("event")
    )
    [(_, _, union_size, intersection_size)] = collect_sorted_rows(
        approximate.estimate_audience_overlap(events_df)
    )
    assert abs(union_size - 300_000) <= 15_000
    assert abs(intersection_size - 50_000) <= 15_000


@parametrize_scenarios(estimates.approx_session_quantiles)
def test_session_quantile_rank_error_is_within_half_a_percent(outcome):
    metrics_by_day = defaultdict(list)
    for _, day, _, size, duration in fetch_sql_rows(
        behaviour_sql.SESSION_SPANS, outcome.tables
    ):
        metrics_by_day[day].append((duration, size))
    estimated = outcome.rows
    expected = [
        (day, percentile, len(metrics_by_day[day]))
        for day in sorted(metrics_by_day)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in estimated] == expected
    for day, percentile, session_count, *quantiles in estimated:
        for quantile, values in zip(quantiles, zip(*metrics_by_day[day])):
            assert quantile in values
            assert (
                sum(value <= quantile for value in values)
                >= (percentile - 0.5) / 100 * session_count - 1
            )
            assert (
                sum(value < quantile for value in values)
                <= (percentile + 0.5) / 100 * session_count + 1
            )


@parametrize_scenarios(estimates.approx_frequent_paths)
def test_frequent_paths_include_all_frequent_trigrams_and_exclude_rare_ones(outcome):
    sessions = [
        tokens
        for *_, tokens in fetch_sql_rows(behaviour_sql.SESSION_TOKENS, outcome.tables)
    ]
    exact = Counter(
        trigram
        for tokens in sessions
        for trigram in zip(tokens, tokens[1:], tokens[2:])
    )
    estimated = {row[:3]: row[3:] for row in outcome.rows}
    assert {
        trigram for trigram, count in exact.items() if count >= 0.005 * exact.total()
    } <= set(estimated)
    for trigram, (occurrences, total) in estimated.items():
        assert total == exact.total()
        assert exact[trigram] >= 0.004 * total
        assert abs(occurrences - exact[trigram]) <= 0.001 * total


@parametrize_scenarios(estimates.sampled_funnel_estimate)
def test_sampled_funnel_is_within_tolerance_of_exact_counts(outcome):
    exact = dict(fetch_sql_rows(estimates_sql.EXACT_FUNNEL, outcome.tables))
    estimated = outcome.rows
    assert [step_no for step_no, *_ in estimated] == [0, 1, 2, 3, 4]
    for step_no, sample_count, estimate, margin in estimated:
        assert estimate == 10 * sample_count
        assert margin == pytest.approx(1.96 * math.sqrt(90 * sample_count))
        assert (
            abs(estimate - exact.get(step_no, 0))
            <= 15 * math.sqrt(exact.get(step_no, 0)) + 30
        )


def test_sampling_is_independent_of_row_order(spark, shop_dir):
    sessions_df = read_latest_plain_run(spark, shop_dir)
    reordered_df = sessions_df.repartition(5).sortWithinPartitions("events")
    assert collect_sorted_rows(
        approximate.sample_sessions(sessions_df, 10)
    ) == collect_sorted_rows(approximate.sample_sessions(reordered_df, 10))
