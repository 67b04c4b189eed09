"""Approximate analyses based on sketches and samples, with memory use independent of traffic volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
    when,
    xxhash64,
)

from funnelmill.functions.steps import Steps, step_list
from funnelmill.operators.funnel_statistics import Z_SCORE_95
from funnelmill.operators.funnels import with_sequence_depth
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.operators.traffic import compute_session_spans
from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS

# Distinct-count sketches have 2**14 slots, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def daily_user_sketches(rollup: DataFrame, steps: Steps) -> DataFrame:
    """Return ``sessions`` and a HyperLogLog sketch of their users per date and sequence funnel step, from step 0."""
    dated_sessions = filter_signed_in(rollup).where(col("event_dt").isNotNull())
    reached_step = col("depth") >= col("step_no")
    return (
        with_sequence_depth(dated_sessions, steps)
        .groupBy("event_dt", "depth")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("step_no", explode(sequence(lit(0), lit(len(step_list(steps))))))
        .groupBy("event_dt", "step_no")
        .agg(
            F.sum(when(reached_step, col("sessions")).otherwise(0)).alias("sessions"),
            when(
                F.max(reached_step), hll_union_agg(when(reached_step, col("sketch")))
            ).alias("sketch"),
        )
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_user_sketches`` into session counts and estimated distinct users per day, week and month."""
    periods_expr = "stack(3, 'day', event_dt, 'week', trunc(event_dt, 'week'), 'month', trunc(event_dt, 'month'))"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (period, period_start)")
        .groupBy("period", "period_start", "step_no")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_audience_overlap(events: DataFrame, top_n: int = 30) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the ``top_n`` most frequent tokens."""
    audiences = (
        filter_signed_in(events)
        .groupBy("event")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
        .orderBy(desc("rows"), "event")
        .limit(top_n)
        .agg(sort_array(collect_list(struct("event", "users"))).alias("audiences"))
    )
    pairs = audiences.select(
        "audiences", posexplode("audiences").alias("index", "a")
    ).select("a", explode(F.slice("audiences", col("index") + 2, top_n)).alias("b"))
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    repartitioned_pairs = pairs.repartition(
        min(top_n, get_shuffle_partitions(events)), "a.event", "b.event"
    )
    return repartitioned_pairs.withColumn("either_users", union_size).select(
        col("a.event").alias("event_a"),
        col("b.event").alias("event_b"),
        "either_users",
        least(intersection_size, "either_users").alias("both_users"),
    )


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate session duration and event count percentiles per start date, with rank error at most 1/``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    metric_cols = ("duration_seconds", "event_count")
    return (
        compute_session_spans(events)
        .groupBy("event_dt")
        .agg(
            count("*").alias("sessions"),
            lit(list(percentiles)).alias("percentile"),
            *(
                percentile_approx(name, probabilities, accuracy).alias(name)
                for name in metric_cols
            ),
        )
        .select("event_dt", "sessions", inline(arrays_zip("percentile", *metric_cols)))
        .select("event_dt", "percentile", "sessions", *metric_cols)
    )


def find_frequent_trigrams(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find trigrams with at least ``min_share`` of all occurrences, with counts accurate to ``max_error`` of the total.

    Each task keeps one frequent-items sketch, so the long tail of rare trigrams is never shuffled. A sketch that
    tracks m items has an error of at most 3.5 / m.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = math.ceil(8 / max_error)
    lags = {"event_1": ("event", 2), "event_2": ("event", 1)}
    tokens = [get("tokens", index).alias(f"event_{index + 1}") for index in range(3)]
    return (
        with_ordered_group_columns(events, SESSION_KEYS, lags=lags)
        .where(col("event_1").isNotNull())
        .select(to_json(array(*lags, "event")).alias("triple"))
        .agg(
            expr(f"approx_top_k(triple, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("total_triples"),
        )
        .select(inline("top").alias("triple", "occurrences"), "total_triples")
        .where(col("occurrences") >= col("total_triples") * (min_share - max_error / 2))
        .withColumn("tokens", from_json("triple", "array<string>"))
        .select(*tokens, "occurrences", "total_triples")
    )


def sample_sessions(rollup: DataFrame, sampling_factor: int) -> DataFrame:
    """Sample one in ``sampling_factor`` sessions by key hash, so the sample is consistent across runs and tables."""
    return rollup.where(pmod(xxhash64(*SESSION_KEYS), lit(sampling_factor)) == 0)


def estimate_funnel(sample: DataFrame, steps: Steps, sampling_factor: int) -> DataFrame:
    """Extrapolate each sequence funnel step's count from a sample, starting at step 0, with a 95% margin of error."""
    step_counts = [
        count_if(col("depth") >= step_no)
        for step_no in range(len(step_list(steps)) + 1)
    ]
    sample_count = col("sampled")
    return (
        with_sequence_depth(sample, steps)
        .agg(array(*step_counts).alias("passing"))
        .select(posexplode("passing").alias("step_no", "sampled"))
        .withColumns(
            {
                "estimate": sample_count * sampling_factor,
                "margin": Z_SCORE_95
                * sqrt(sample_count * (sampling_factor * (sampling_factor - 1))),
            }
        )
    )
