"""Conversion analysis: experiment lift, event odds ratios, cart abandonment and channel attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES
from funnelmill.functions.times import WEEK
from funnelmill.operators.event_depths import compute_timed_depths_from_events
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.scaling.frames import union_all
from funnelmill.scaling.hot_keys import transform_within_groups
from funnelmill.scaling.sliding import with_trailing_aggregates
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize


def experiment_lift(
    events: DataFrame,
    entry: str,
    goal: str,
    control: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Compute the ``entry`` to ``goal`` conversion rate within the window, and lift over control, per ``variant``.

    Users exposed to multiple variants, or none, are excluded. ``z_score`` is the pooled two-proportion z statistic.
    """
    variant = nullif("variant", lit(""))
    variant_aggs = [F.min(variant).alias("variant"), F.max(variant).alias("other")]
    variants = materialize(
        compute_timed_depths_from_events(
            filter_signed_in(events),
            [entry, goal],
            window_minutes,
            further=variant_aggs,
        )
        .groupBy("user_id")
        .agg(
            F.min("variant").alias("variant"),
            F.max("other").alias("other"),
            F.max("depth").alias("depth"),
        )
        .where((col("variant") == col("other")) & (col("depth") > 0))
        .groupBy("variant")
        .agg(
            count("*").alias("entered"), count_if(col("depth") == 2).alias("converted")
        )
        .withColumn("rate", col("converted") / col("entered"))
    )
    is_control = col("variant") == control
    control_stats = (
        variants.where(is_control)
        .select(struct("entered", "converted", "rate"))
        .scalar()
    )
    pooled_rate = (col("converted") + col("base.converted")) / (
        col("entered") + col("base.entered")
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("entered") + 1 / col("base.entered"))
    )
    return variants.withColumn("base", when(~is_control, control_stats)).select(
        *variants.columns,
        (try_divide("rate", "base.rate") - 1).alias("lift"),
        try_divide(col("rate") - col("base.rate"), standard_error).alias("z_score"),
    )


def compute_event_odds_ratios(events: DataFrame, entry: str, goal: str) -> DataFrame:
    """Compute the odds ratio of reaching ``goal`` with versus without each token, in sessions containing ``entry``.

    Only events before a session's first goal count. The window functions run on one row per session and token.
    """
    token = col("event")
    session_window = Window.partitionBy(*SESSION_KEYS)
    goal_s = col("goal_s")

    def is_before_goal(event_s: Column, event_token: Column) -> Column:
        return coalesce(
            (event_s < goal_s) | ((event_s == goal_s) & (event_token < goal)),
            event_s.isNotNull(),
        )

    def get_tokens_before_goal(session_events: DataFrame) -> DataFrame:
        entry_time, goal_time = (
            F.min(when(token == step, col("first_s"))).over(session_window)
            for step in (entry, goal)
        )
        return (
            session_events.groupBy(*SESSION_KEYS, "event")
            .agg(F.min("epoch_s").alias("first_s"))
            .withColumns({"entry_s": entry_time, "goal_s": goal_time})
            .where(
                is_before_goal(col("entry_s"), lit(entry))
                & is_before_goal(col("first_s"), token)
            )
        )

    token_counts = materialize(
        transform_within_groups(events, SESSION_KEYS, get_tokens_before_goal)
        .groupBy("event")
        .agg(
            count(goal_s).alias("converted_with"),
            count_if(goal_s.isNull()).alias("dropped_with"),
        )
    )
    entry_totals = (
        token_counts.where(token == entry)
        .select(struct("converted_with", "dropped_with"))
        .scalar()
    )
    counts_without = {
        f"{outcome}_without": entry_totals[f"{outcome}_with"] - col(f"{outcome}_with")
        for outcome in ("converted", "dropped")
    }
    a, b, c, d = (
        col(name) + 0.5 for name in ("converted_with", "dropped_with", *counts_without)
    )
    return (
        token_counts.where(token != entry)
        .withColumns(counts_without)
        .withColumn("odds_ratio", a * d / (b * c))
    )


def find_abandoned_carts(
    events: DataFrame, cart: str, payment: str, within_seconds: int = WEEK
) -> DataFrame:
    """Find sessions unpaid after their last add-to-cart, with the user's next payment time in the recovery window."""
    event_s = col("epoch_s")
    is_cart = col("event") == cart
    is_payment = col("event") == payment
    signed_in = filter_signed_in(events)
    abandoned = materialize(
        signed_in.where(is_cart | is_payment)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max(when(is_cart, event_s)).alias("abandoned_s"),
            count_if(is_cart).alias("cart_adds"),
            F.max(when(is_payment, event_s)).alias("last_paid_s"),
        )
        .where("cart_adds > 0 AND (last_paid_s IS NULL OR last_paid_s < abandoned_s)")
    )
    # Shift payments back one second, since they only recover carts abandoned strictly earlier.
    payments = signed_in.where(is_payment).select(
        "user_id", (event_s - 1).alias("abandoned_s"), event_s.alias("paid_s")
    )
    timeline = (
        union_all([abandoned.select("user_id", "abandoned_s"), payments])
        .groupBy("user_id", "abandoned_s")
        .agg(F.min("paid_s").alias("paid_s"))
    )
    next_payments = with_trailing_aggregates(
        timeline,
        ["user_id"],
        -col("abandoned_s"),
        within_seconds - 1,
        minima={"next": col("paid_s")},
    )
    return abandoned.join(next_payments, ["user_id", "abandoned_s"]).select(
        *SESSION_KEYS,
        timestamp_seconds("abandoned_s").alias("abandoned_at"),
        "cart_adds",
        timestamp_seconds("next").alias("recovered_at"),
    )


def get_session_channels(events: DataFrame, goal: str) -> DataFrame:
    """Return the start ``epoch_s``, initial ``channel`` and ``converted`` flag of each signed-in session."""
    return (
        filter_signed_in(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(struct("epoch_s", "channel")).alias("start"),
            F.max(col("event") == goal).alias("converted"),
        )
        .select(*SESSION_KEYS, "start.*", "converted")
    )


def attribute_conversions(
    events: DataFrame, goal: str, lookback_seconds: int = WEEK
) -> DataFrame:
    """Attribute conversions to channels using first-touch, last-touch and linear attribution.

    Two window passes avoid joining conversions to touches. A lookback counts the n touches of each
    conversion, then a lookahead sums 1/n over the conversions that each touch contributed to.
    """
    start_s = col("epoch_s")
    conversions = col("conversions")
    touchpoints = (
        get_session_channels(events, goal)
        .groupBy("user_id", "epoch_s", "channel")
        .agg(count("*").alias("sessions"), count_if("converted").alias("conversions"))
    )
    first_touch = {"earliest": struct("epoch_s", "channel")}
    with_touches = with_trailing_aggregates(
        touchpoints,
        ["user_id"],
        start_s,
        lookback_seconds,
        {"touches": col("sessions")},
        first_touch,
    )
    with_shares = with_trailing_aggregates(
        with_touches,
        ["user_id"],
        -start_s,
        lookback_seconds,
        {"share": conversions / col("touches")},
    )
    credits = with_shares.selectExpr(
        "stack(2, earliest.channel, conversions, 0L, 0D, channel, 0L, conversions, sessions * share)"
    ).toDF("channel", "first_touch", "last_touch", "linear_credit")
    return credits.groupBy("channel").agg(
        *(F.sum(name).alias(name) for name in credits.columns[1:])
    )
