"""Merchandising funnels: cart value and search attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when, zeroifnull

from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    step_list,
    timed_depth,
)
from funnelmill.functions.times import epoch_to_date
from funnelmill.operators.event_depths import step_time_aggregates, step_time_columns
from funnelmill.scaling.ordering import forward_fill
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize

_PRICE_PATTERN = r"^\d{1,9}(\.\d\d?)?\z"


def compute_cart_value_by_depth(
    events: DataFrame,
    steps: Steps,
    removal_token: str,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Compute cart counts and value by date and depth for a timed funnel whose first step is add-to-cart.

    A cart is dated by its last addition. Each added ``item`` counts once, at its highest ``amount``, so resent
    lines do not inflate totals. Items with a missing or invalid amount count as ``unpriced_items``. An item with
    a ``removal_token`` event in or after the second of its last addition counts only toward ``removed_items``.
    """
    steps = step_list(steps)
    is_addition = col("event") == steps[0]
    cents = when(
        col("amount").rlike(_PRICE_PATTERN),
        col("amount").try_cast("decimal(11, 2)") * 100,
    )
    item_times = step_time_columns(len(steps))
    session_times = [F.max(time) for time in item_times]
    is_in_cart = (item_times[0] > col("removed_s")) | (
        item_times[0].isNotNull() & col("removed_s").isNull()
    )
    return (
        events.where(col("event").isin(*steps, removal_token))
        .groupBy(*SESSION_KEYS, "item")
        .agg(
            *step_time_aggregates(steps),
            F.max(when(is_addition, cents.cast("bigint"))).alias("cents"),
            F.max(when(col("event") == removal_token, col("epoch_s"))).alias(
                "removed_s"
            ),
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            epoch_to_date(session_times[0]).alias("event_dt"),
            timed_depth(session_times, window_minutes).alias("depth"),
            count(item_times[0]).alias("added_items"),
            count_if(is_in_cart).alias("items"),
            count(when(is_in_cart, col("cents"))).alias("priced_items"),
            F.sum(when(is_in_cart, col("cents"))).alias("cents"),
        )
        .where(col("added_items") > 0)
        .groupBy("event_dt", "depth")
        .agg(
            count("*").alias("carts"),
            F.sum("items").alias("items"),
            F.sum(col("added_items") - col("items")).alias("removed_items"),
            F.sum(col("items") - col("priced_items")).alias("unpriced_items"),
            zeroifnull(F.sum("cents")).alias("value_cents"),
        )
    )


def compute_search_outcomes(
    events: DataFrame, search_token: str, **outcomes: str
) -> DataFrame:
    """Count, per non-empty ``search_text``, the sessions that ``searched`` for it and that reached each outcome.

    ``outcomes`` maps output column names to event tokens. Each outcome event is attributed to the session's latest
    search at or before it, with no lookback limit. For searches in the same second, only the smallest text is kept.
    """
    token = col("event")
    search_text = col("search_text")
    is_search = (token == search_token) & (search_text != "")
    events_by_second = materialize(
        events.where(is_search | token.isin(*outcomes.values()))
        .groupBy(*SESSION_KEYS, "epoch_s")
        .agg(
            F.min(when(is_search, search_text)).alias("search_text"),
            *(
                bool_or(token == outcome).alias(name)
                for name, outcome in outcomes.items()
            ),
        )
    )
    return (
        forward_fill(events_by_second, SESSION_KEYS, "search_text")
        .where(search_text.isNotNull())
        .groupBy("search_text", *SESSION_KEYS)
        .agg(*(bool_or(name).alias(name) for name in outcomes))
        .groupBy("search_text")
        .agg(
            count("*").alias("searched"),
            *(count_if(name).alias(name) for name in outcomes),
        )
    )
