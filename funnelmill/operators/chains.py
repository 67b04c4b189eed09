"""Markov chains over tokens, channels and pages, estimated from observed transition frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    struct,
    try_divide,
    when,
)

from funnelmill.operators.conversion import get_session_channels
from funnelmill.scaling.linear import solve
from funnelmill.scaling.lookups import look_up
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize


def _transition_probabilities(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Divide the ``count`` of each ``node`` to ``neighbour`` transition by the source node's ``visits``."""
    with_visits = look_up(transitions, states, ["node"], spread_by=["neighbour"])
    return with_visits.select(
        "node", "neighbour", (col("count") / col("visits")).alias("weight")
    )


def goal_probabilities(events: DataFrame, goal: str) -> DataFrame:
    """Compute each token's probability of reaching ``goal`` before exit, and its expected number of transitions.

    Each session is truncated at its first goal event.
    """
    token = col("event")
    first_goal = col("first_goal")
    ordered = with_ordered_group_columns(
        events,
        SESSION_KEYS,
        lags={"previous_s": ("epoch_s", 1), "previous": ("event", 1)},
        minima={"first_goal": when(token == goal, struct("epoch_s", "event"))},
    )
    previous_event = struct(
        col("previous_s").alias("epoch_s"), col("previous").alias("event")
    )
    transitions = materialize(
        ordered.where(
            col("previous").isNull()
            | first_goal.isNull()
            | (previous_event < first_goal)
        )
        .groupBy(col("previous").alias("node"), token.alias("neighbour"))
        .count()
    )
    to_goal = col("neighbour") == goal
    tokens = (
        transitions.where(~to_goal)
        .groupBy(col("neighbour").alias("node"))
        .agg(F.sum("count").alias("visits"))
    )
    edges = materialize(_transition_probabilities(transitions, tokens))
    constants = edges.where(to_goal).selectExpr(
        "node", "'pay_probability' AS system", "weight AS value"
    )
    solution = solve(
        edges.where(~to_goal),
        constants.union(tokens.selectExpr("node", "'expected_moves'", "1D")),
    )
    metric_aggs = [
        F.sum(when(col("system") == name, col("value")).otherwise(0.0)).alias(name)
        for name in ("pay_probability", "expected_moves")
    ]
    token_metrics = tokens.join(solution.groupBy("node").agg(*metric_aggs), "node")
    return token_metrics.withColumnsRenamed({"node": "event", "visits": "moves"})


def channel_removal_effects(
    events: DataFrame, goal: str, hub_count: int = 32
) -> DataFrame:
    """Compute the share of conversions lost by removing each channel from the Markov chain of user journeys.

    This equals the probability that a converting walk visits the channel. Let G[i, c] be the expected visits to c
    on a walk from i. A journey reaches c with probability (touches of c / journeys) / G[c, c], and its probability
    of converting from there is the sum over d of G[c, d] times the conversion rate of d. ``hub_count`` is passed to
    ``expected_visits_and_rewards`` and does not affect the result.
    """
    sort_key = struct("epoch_s", "session_id")
    journeys = with_ordered_group_columns(
        materialize(get_session_channels(events, goal)),
        ["user_id"],
        then_by=["session_id", "channel", "converted"],
        lags={"node": ("channel", 1)},
        minima={"end": when(col("converted"), sort_key)},
    )
    transitions = materialize(
        journeys.where(col("end").isNull() | (sort_key <= col("end")))
        .groupBy("node", col("channel").alias("neighbour"))
        .agg(count("*").alias("count"), count_if("converted").alias("conversions"))
    )
    channels = materialize(
        transitions.groupBy(col("neighbour").alias("node")).agg(
            F.sum("count").alias("visits"), F.sum("conversions").alias("conversions")
        )
    )
    rates = channels.selectExpr("node", "visits", "conversions / visits AS reward")
    expectations = expected_visits_and_rewards(
        materialize(_transition_probabilities(transitions, channels)), rates, hub_count
    )
    conversions_via_channel = col("visits") / col("returns") * col("rewards")
    return channels.join(expectations, "node").select(
        col("node").alias("channel"),
        col("visits").alias("touches"),
        try_divide(
            conversions_via_channel, transitions.agg(F.sum("conversions")).scalar()
        ).alias("removal_effect"),
    )


def expected_visits_and_rewards(
    edges: DataFrame, nodes: DataFrame, hub_count: int
) -> DataFrame:
    """For a walk from each ``node``, compute the expected visits to that node (``returns``) and total ``rewards``.

    ``nodes`` has ``node``, ``visits`` and the ``reward`` per visit. Nearly every node reaches every other through
    the most visited nodes, so the top ``hub_count`` are treated as hubs and walks are split at the first hub. Only
    hubs are expanded to all nodes. Other nodes are expanded to those reachable without passing through a hub, which
    avoids generating all pairs for a long tail of rare nodes.
    """

    def build_unit_vectors(node_subset: DataFrame) -> DataFrame:
        return node_subset.selectExpr("node", "node AS system", "1D AS value")

    hubs = broadcast(
        nodes.orderBy(desc("visits"), "node").limit(hub_count).select("node")
    )
    visits_until_hub = solve(
        edges.join(hubs, "node", "left_anti"), build_unit_vectors(nodes)
    )
    reversed_edges = edges.selectExpr(
        "neighbour AS node", "node AS neighbour", "weight"
    )
    # A hub visit expands to all remaining visits of the walk; any other visit counts only itself.
    expanded_visits = solve(reversed_edges, build_unit_vectors(hubs)).unionByName(
        build_unit_vectors(nodes.join(hubs, "node", "left_anti"))
    )
    visit_rewards = (
        expanded_visits.join(nodes, "node")
        .groupBy("system")
        .agg(expr("sum(value * reward) AS worth"))
    )
    with_returns = visits_until_hub.join(
        expanded_visits.withColumnRenamed("value", "back"), ["node", "system"], "left"
    )
    with_rewards = look_up(with_returns, visit_rewards, ["system"], spread_by=["node"])
    return with_rewards.groupBy("node").agg(
        expr("sum(value * back) AS returns"), expr("sum(value * worth) AS rewards")
    )


def page_ranks(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute inbound and outbound transition counts and the transition-weighted PageRank of each ``page``.

    Teleportation is uniform over all pages, including from dangling nodes. The ranks are therefore proportional to
    the solution of x = 1 + damping * (transition probabilities) * x, which avoids a global sum in each iteration.
    """
    page_views = events.where(col("page") != "")
    # A session's first page has a null origin, which keeps pages without transitions in the result.
    transitions = materialize(
        with_ordered_group_columns(
            page_views, SESSION_KEYS, then_by=["page"], lags={"origin": ("page", 1)}
        )
        .where(~col("origin").eqNullSafe(col("page")))
        .groupBy("origin", "page")
        .count()
    )
    pages = materialize(
        transitions.selectExpr(
            "stack(2, page, nvl2(origin, count, 0L), 0L, origin, 0L, count) AS (node, entered, left)"
        )
        .where(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("entered").alias("moves_in"), F.sum("left").alias("moves_out"))
    )
    edges = materialize(
        look_up(
            transitions.dropna(),
            pages.withColumnRenamed("node", "origin"),
            ["origin"],
            spread_by=["page"],
        ).select(
            col("page").alias("node"),
            col("origin").alias("neighbour"),
            (damping * col("count") / col("moves_out")).alias("weight"),
        )
    )
    raw_ranks = solve(
        edges, pages.selectExpr("node", "'rank' AS system", "1D AS value")
    )
    score = col("value") / raw_ranks.agg(F.sum("value")).scalar()
    return pages.join(raw_ranks, "node").select(
        col("node").alias("page"), "moves_in", "moves_out", score.alias("score")
    )
