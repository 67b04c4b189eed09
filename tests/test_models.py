"""Evaluate the models on held-out data against simple baselines.

The sessions built here are synthetic, with injected effects that the models should detect.
"""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from funnelmill.functions.times import DAY, day_start_seconds
from funnelmill.models import dropoff_rules, embeddings, logistic, next_event, returning
from funnelmill.queries import behaviour_sql, predictions
from funnelmill.queries.shop import CART_ADD, PAYMENT, read_fact_events
from funnelmill.schema import EVENT_SCHEMA
from tests.helpers import create_df, collect_sorted_rows, fetch_sql_rows
from tests.scenarios import LARGER_SHOP, SHOP, parametrize_scenarios

CUTOFF = datetime.fromisoformat(predictions.CUTOFF_DATE)


def split_sessions_at_cutoff(tables):
    """Return train and test dicts of tokens by (user, session). Training sessions start before the cutoff."""
    train_sessions, test_sessions = {}, {}
    for user, session, start, tokens in fetch_sql_rows(
        behaviour_sql.SESSION_TOKENS, tables
    ):
        (train_sessions if start < CUTOFF else test_sessions)[user, session] = tokens
    return train_sessions, test_sessions


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def openings(sessions):
    return {
        ids: tokens
        for ids, tokens in sessions.items()
        if len(tokens) >= 3 and PAYMENT not in tokens[:3]
    }


@parametrize_scenarios(predictions.conversion_propensity)
def test_propensity_scores_every_eligible_held_out_session(outcome):
    test_sessions = openings(split_sessions_at_cutoff(outcome.tables)[1])
    scored = outcome.rows
    assert [row[:3] for row in scored] == sorted(
        (*ids, PAYMENT in tokens) for ids, tokens in test_sessions.items()
    )
    assert all(0 <= score <= 1 for *_, score in scored)


@parametrize_scenarios(predictions.conversion_propensity, LARGER_SHOP)
def test_propensity_is_calibrated_and_matches_third_token_baseline_auc(outcome):
    train_sessions, test_sessions = map(
        openings, split_sessions_at_cutoff(outcome.tables)
    )
    labels_by_token = defaultdict(list)
    for tokens in train_sessions.values():
        labels_by_token[tokens[2]].append(PAYMENT in tokens)
        labels_by_token[None].append(PAYMENT in tokens)
    conversion_rates = {
        token: np.mean(labels) for token, labels in labels_by_token.items()
    }
    users, sessions, labels, scores = zip(*outcome.rows)
    baseline = [
        conversion_rates.get(test_sessions[ids][2], conversion_rates[None])
        for ids in zip(users, sessions)
    ]
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.05
    assert compute_roc_auc(labels, scores) >= compute_roc_auc(labels, baseline) - 0.03


@parametrize_scenarios(predictions.next_event_prediction)
def test_next_event_accuracy_matches_bigram_baseline(outcome):
    train_sessions, test_sessions = split_sessions_at_cutoff(outcome.tables)
    transitions = defaultdict(Counter)
    for tokens in train_sessions.values():
        for previous, token in zip(tokens, tokens[1:]):
            transitions[previous][token] += 1
            transitions[None][token] += 1
    top_next = {
        previous: min(counts, key=lambda token: (-counts[token], token))
        for previous, counts in transitions.items()
    }
    steps = [
        (*ids, n + 1, tokens[n], tokens[n - 1])
        for ids, tokens in test_sessions.items()
        for n in range(1, len(tokens))
    ]

    predicted = outcome.rows
    assert [row[:4] for row in predicted] == [step[:4] for step in steps]
    assert {prediction for *_, prediction in predicted} <= set(transitions[None])
    baseline_hits = sum(
        actual == top_next.get(previous, top_next[None])
        for *_, actual, previous in steps
    )
    assert sum(
        actual == prediction for *_, actual, prediction in predicted
    ) >= baseline_hits - 0.02 * len(steps)


def create_events_df(spark, sessions):
    rows = [
        ("u", str(n), epoch_s, token)
        for n, tokens in enumerate(sessions)
        for epoch_s, token in enumerate(tokens)
    ]
    return create_df(spark, rows, EVENT_SCHEMA)


def test_next_event_model_backs_off_from_trigram_to_unigram(
    spark, folder, either_route
):
    train_df = create_events_df(spark, ["abc"] * 30 + ["xbd"] * 20 + ["ybe"])
    next_event.fit_next_event(next_event.steps_with_context(train_df), folder / "model")
    steps_df = next_event.steps_with_context(
        create_events_df(spark, ["ab?", "xb?", "yb?", "zz?"])
    )
    predicted_df = next_event.predict_next_event(
        steps_df.where("event_no = 3"), folder / "model"
    )
    assert [
        token
        for _, token in collect_sorted_rows(
            predicted_df.select("session_id", "predicted")
        )
    ] == ["c", "d", "c", "b"]


def get_recently_active_users(spark, tables):
    """Return (user, idle seconds, returned) for each user active in the 28 days before the cutoff."""
    ages_by_user = defaultdict(list)
    for user, _, epoch_s, _ in collect_sorted_rows(
        read_fact_events(spark, tables).where("user_id != ''")
    ):
        ages_by_user[user].append(day_start_seconds(predictions.CUTOFF_DATE) - epoch_s)
    return sorted(
        (
            user,
            min(age for age in event_ages if age > 0),
            any(-14 * DAY < age <= 0 for age in event_ages),
        )
        for user, event_ages in ages_by_user.items()
        if any(0 < age <= 28 * DAY for age in event_ages)
    )


@parametrize_scenarios(predictions.user_return_prediction)
def test_every_recently_active_user_gets_a_return_score(spark, outcome):
    scored = outcome.rows
    assert [row[:3] for row in scored] == get_recently_active_users(
        spark, outcome.tables
    )
    assert all(0 <= score <= 1 for *_, score in scored)


@parametrize_scenarios(predictions.user_return_prediction, LARGER_SHOP)
def test_return_scores_match_recency_baseline_auc(outcome):
    _, idle_seconds, returned, scores = zip(*outcome.rows)
    assert (
        compute_roc_auc(returned, scores)
        >= compute_roc_auc(returned, -np.array(idle_seconds)) - 0.05
    )


def test_post_cutoff_events_do_not_leak_into_return_scores(spark, folder, shop_dir):
    def fit_and_score(events_df, name):
        user_days_df = returning.aggregate_user_days(events_df)
        returning.fit_returning(user_days_df, predictions.CUTOFF_DATE, folder / name)
        return collect_sorted_rows(
            returning.score_returning(
                user_days_df, predictions.CUTOFF_DATE, folder / name
            ).select("user_id", "score")
        )

    events_df = read_fact_events(spark, shop_dir)
    assert fit_and_score(events_df, "all") == fit_and_score(
        events_df.where(col("epoch_s") < day_start_seconds(predictions.CUTOFF_DATE)),
        "earlier",
    )


def compute_centroid_distances(features, clusters):
    """Return each session's squared distance to its assigned centroid and to the nearest centroid."""
    centroids = pd.DataFrame(features).groupby(clusters).mean()
    distances = ((features[:, None, :] - centroids.to_numpy()) ** 2).sum(axis=2)
    return distances[
        np.arange(len(features)), centroids.index.get_indexer(clusters)
    ], distances.min(axis=1)


@parametrize_scenarios(predictions.session_clusters)
def test_every_session_gets_a_cluster(outcome):
    clustered = outcome.rows
    sessions = fetch_sql_rows(behaviour_sql.SESSION_TOKENS, outcome.tables)
    assert [row[:3] for row in clustered] == [
        (user, session, len(tokens)) for user, session, _, tokens in sessions
    ]
    assert {cluster for *_, cluster in clustered} <= set(range(6))


@parametrize_scenarios(predictions.session_clusters, SHOP)
def test_clusters_are_compact_converged_and_deterministic(spark, outcome):
    features = np.array(
        [
            [
                np.mean([token.startswith(area) for token in tokens])
                for area in predictions.SITE_AREAS
            ]
            for *_, tokens in fetch_sql_rows(
                behaviour_sql.SESSION_TOKENS, outcome.tables
            )
        ]
    )
    clustered = outcome.rows
    clusters = np.array([cluster for *_, cluster in clustered])
    assigned_distances, nearest_distances = compute_centroid_distances(
        features, clusters
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(features, features.argmax(axis=1))[0].sum()
    )
    assert len(np.unique(np.column_stack([features, clusters]), axis=0)) == len(
        np.unique(features, axis=0)
    )
    assert (
        collect_sorted_rows(predictions.session_clusters(spark, outcome.tables))
        == clustered
    )


def test_dropoff_rules_identify_only_the_injected_cause(spark):
    rng, rows = random.Random(5), []
    for i in range(4000):
        platform, version, channel = (
            rng.choice(["web", "tv"]),
            rng.choice("12"),
            rng.choice("xyz"),
        )
        converted = rng.random() < (0.1 if (platform, version) == ("tv", "2") else 0.8)
        tokens = ["home", "view", "buy" if converted else "leave"]
        rows += [
            ("u", str(i), epoch_s, token, platform, version, channel)
            for epoch_s, token in enumerate(tokens)
        ]
    events_df = create_df(
        spark, rows, f"{EVENT_SCHEMA}, platform string, version string, channel string"
    )
    examples_df = dropoff_rules.build_hop_examples(
        events_df, "view,buy", ["platform", "version", "channel"]
    )
    held_out_rates = dict(
        collect_sorted_rows(
            dropoff_rules.learn_rules(examples_df).select("rule", "held_out_drop_rate")
        )
    )
    injected_rule = "platform = 'tv' and version = '2'"
    assert set(held_out_rates) == {
        dropoff_rules.BASELINE_RULE,
        "platform = 'tv'",
        "version = '2'",
        injected_rule,
    }
    assert held_out_rates[injected_rule] == pytest.approx(0.9, abs=0.06)


@parametrize_scenarios(predictions.dropoff_rules_by_trait)
def test_every_rule_exceeds_the_baseline_drop_rate_of_its_step(outcome):
    rules = [(*row[:2], row[outcome.columns.index("lift")]) for row in outcome.rows]
    assert all(
        lift == 1 if rule == dropoff_rules.BASELINE_RULE else lift > 1
        for _, rule, lift in rules
    )
    assert {step_no for step_no, *_ in rules} == {
        n for n, rule, _ in rules if rule == dropoff_rules.BASELINE_RULE
    }


@parametrize_scenarios(predictions.dropoff_rules_by_trait, LARGER_SHOP)
def test_shop_rules_exist_and_generalize_to_held_out_sessions(outcome):
    lifts = [row[-1] for row in outcome.rows if row[1] != dropoff_rules.BASELINE_RULE]
    assert lifts and min(lifts) >= 1.05


def test_logistic_fit_raises_on_non_convergence(spark, folder):
    examples_df = spark.range(50).selectExpr(
        "double(id) AS x", "id % 7 < id / 10 AS label"
    )
    with pytest.raises(ArithmeticError):
        logistic.fit(
            examples_df,
            VectorAssembler(inputCols=["x"], outputCol="features"),
            folder / "model",
            1,
            max_steps=1,
        )


def test_interchangeable_tokens_are_nearest_neighbours(spark, folder):
    rng = random.Random(7)
    next_pages = {page: rng.sample(range(20), 3) for page in range(20)}

    def generate_session():
        page = rng.randrange(20)
        for _ in range(12):
            page = rng.choice(next_pages[page] * 3 + [rng.randrange(20)])
            yield f"{page}:{rng.choice(['old', 'new'])}"

    vectors_df = embeddings.fit_embeddings(
        create_events_df(spark, [generate_session() for _ in range(2000)]),
        folder / "model",
    )
    nearest = collect_sorted_rows(
        embeddings.find_nearest_tokens(vectors_df, count=1).select("event", "neighbour")
    )
    assert len(nearest) == 40
    assert all(
        token != neighbour and token.split(":")[0] == neighbour.split(":")[0]
        for token, neighbour in nearest
    )


def test_injected_variant_outranks_noise_and_neighbour_search_has_high_recall(
    spark, folder, larger_shop_dir
):
    is_variant = (col("event") == CART_ADD) & (
        pmod(F.hash("session_id", "epoch_s"), lit(20)) == 0
    )
    events_df = read_fact_events(spark, larger_shop_dir)
    events_df = events_df.withColumn(
        "event", when(is_variant, "variant").otherwise(col("event"))
    )
    vectors_df = embeddings.fit_embeddings(events_df, folder / "model")
    neighbours = embeddings.find_nearest_tokens(vectors_df).toPandas()
    assert neighbours.query("event == @CART_ADD and neighbour_rank == 1")[
        "neighbour"
    ].tolist() == ["variant"]

    dense_vectors = (
        vectors_df.toPandas()
        .pivot(index="event", columns="context", values="weight")
        .fillna(0)
    )
    similarities = dense_vectors @ dense_vectors.T
    assert np.allclose(
        neighbours["similarity"],
        [
            similarities.at[pair]
            for pair in zip(neighbours["event"], neighbours["neighbour"])
        ],
    )
    fifth_best = pd.Series(
        np.sort(similarities.to_numpy(), axis=1)[:, -6], similarities.index
    )
    assert (
        np.mean(
            neighbours["similarity"].to_numpy()
            >= fifth_best[neighbours["event"]].to_numpy() - 1e-8
        )
        >= 0.9
    )


def test_neighbours_match_brute_force_when_many_tokens_share_a_context(
    spark, either_route
):
    rng = np.random.default_rng(7)
    weights = rng.random((300, 30)) * (rng.random((300, 30)) < 0.6)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    weights[[2, 200]] = 0
    rows = [
        (f"{token:03}", token + 1, context, weight)
        for (token, context), weight in np.ndenumerate(weights)
    ]
    neighbours_df = embeddings.find_nearest_tokens(
        create_df(
            spark, rows, "event string, support bigint, context bigint, weight double"
        )
    )
    similarities = (weights @ weights.T).round(9)
    np.fill_diagonal(similarities, -1)
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    expected = [
        (f"{token:03}", rank + 1, f"{neighbour:03}")
        for (token, rank), neighbour in np.ndenumerate(nearest)
    ]
    assert (
        collect_sorted_rows(
            neighbours_df.select("event", "neighbour_rank", "neighbour")
        )
        == expected
    )


@parametrize_scenarios(predictions.similar_event_embeddings)
def test_every_token_with_a_context_gets_five_neighbours(outcome):
    sessions = [
        tokens
        for *_, tokens in fetch_sql_rows(behaviour_sql.SESSION_TOKENS, outcome.tables)
        if len(tokens) > 1
    ]
    assert Counter(token for token, *_ in outcome.rows) == {
        token: 5 for tokens in sessions for token in tokens
    }
