"""Short, interpretable rules for sessions that drop out of the timed funnel, such as ``platform = tv``.

This is subgroup discovery by exhaustive search: one grouping-sets aggregation scores every rule. A
rule is kept only if every condition is significant, that is, if its sessions drop out significantly more
often than those that meet all the other conditions but not that one. The holdout set must then
confirm that its drop rate is significantly above the hop's baseline.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode_outer,
    grouping_id,
    lit,
    nullif,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from funnelmill.functions.steps import Steps, step_list
from funnelmill.operators.event_depths import (
    step_time_columns,
    compute_timed_depths_from_events,
)
from funnelmill.scaling.ordering import with_ordered_group_columns
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize

BASELINE_RULE = "all sessions"

_EARLY_EVENTS = ("first_event", "second_event")
_HOLDOUT_MODULUS = 4
# One-sided critical value: a rule with no effect passes the holdout test 5% of the time.
_VALIDATION_Z_THRESHOLD = 1.645


def build_hop_examples(
    events: DataFrame, steps: Steps, features: Sequence[str]
) -> DataFrame:
    """Build one example per session and hop it reaches: ``step_no``, the ``dropped`` label, and the rule inputs.

    The inputs are the ``features`` of the session's first event, plus its first two tokens if they occurred no later
    than the step before the hop; later tokens would leak the label. A subset of sessions is marked ``held_out``.
    """
    steps = step_list(steps)
    ordered_events = with_ordered_group_columns(
        events, SESSION_KEYS, then_by=["event", *features]
    )
    early_event_aggs = [
        F.max(
            when(col("position") == position, struct("epoch_s", "event", *features))
        ).alias(name)
        for position, name in enumerate(_EARLY_EVENTS, 1)
    ]
    reached_times = F.slice(array(*step_time_columns(len(steps))[:-1]), 1, col("depth"))
    step_no = col("index") + 2
    pre_hop_tokens = [
        when(
            (event["epoch_s"] <= col("reached_s"))
            & (event["event"] != element_at(lit(steps), step_no)),
            event["event"],
        )
        for event in map(col, _EARLY_EVENTS)
    ]
    return (
        compute_timed_depths_from_events(
            ordered_events, steps, further=early_event_aggs
        )
        .select("*", posexplode(reached_times).alias("index", "reached_s"))
        .select(
            step_no.alias("step_no"),
            (col("depth") < step_no).alias("dropped"),
            (pmod(F.hash(*SESSION_KEYS), lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
            *(col(_EARLY_EVENTS[0])[feature].alias(feature) for feature in features),
            *(token.alias(name) for name, token in zip(_EARLY_EVENTS, pre_hop_tokens)),
        )
    )


def learn_rules(
    examples: DataFrame,
    max_conditions: int = 3,
    min_sessions: int = 20,
    min_z: float = 3.0,
    min_lift: float = 1.05,
) -> DataFrame:
    """Return the rules for each hop, with their drop rates in the training and holdout sets.

    Each hop also gets ``BASELINE_RULE``, against which ``lift`` is measured. ``z_score`` is the minimum
    over the rule's conditions. A rule must reach ``min_lift`` in both sets.
    """
    features = [
        column
        for column in examples.columns
        if column not in ("step_no", "dropped", "held_out")
    ]
    held_out = col("held_out")
    dropped = col("dropped")
    count_predicates = {
        "sessions": ~held_out,
        "dropped": ~held_out & dropped,
        "held_out_sessions": held_out,
        "held_out_dropped": held_out & dropped,
    }
    grouping_sets = [
        ["step_no", *subset]
        for size in range(max_conditions + 1)
        for subset in combinations(features, size)
    ]
    conditions = [
        concat(lit(f"{feature} = '"), col(feature), lit("'")) for feature in features
    ]
    candidates = materialize(
        examples.groupBy("step_no", *features)
        .agg(
            *(
                count_if(predicate).alias(name)
                for name, predicate in count_predicates.items()
            )
        )
        .groupingSets(grouping_sets, "step_no", *features)
        .agg(
            *(F.sum(name).alias(name) for name in count_predicates),
            bit_count(grouping_id()).alias("unused"),
        )
        .withColumn("conditions", array_compact(array(*conditions)))
        .where(F.size("conditions") + col("unused") == len(features))
        .where((col("sessions") >= min_sessions) | (F.size("conditions") == 0))
        .select(
            "step_no",
            "conditions",
            *count_predicates,
            try_divide("dropped", "sessions").alias("drop_rate"),
        )
        .withColumn(
            "held_out_drop_rate", try_divide("held_out_dropped", "held_out_sessions")
        )
    )

    parent_rules = candidates.selectExpr(
        "step_no", "conditions AS others", "sessions AS pool", "drop_rate AS pool_rate"
    )
    z_score = _z_score("drop_rate", "sessions", "pool_rate", "pool")
    baselines = candidates.where(F.size("conditions") == 0).selectExpr(
        "step_no",
        "drop_rate AS overall_rate",
        "held_out_drop_rate AS held_out_rate",
        "held_out_sessions AS held_out",
    )
    lift = try_divide("drop_rate", "overall_rate")
    held_out_lift = try_divide("held_out_drop_rate", "held_out_rate")
    is_validated = (
        _z_score("held_out_drop_rate", "held_out_sessions", "held_out_rate", "held_out")
        >= _VALIDATION_Z_THRESHOLD
    )
    meets_thresholds = (
        (col("z_score") >= min_z)
        & is_validated
        & (lift >= min_lift)
        & (held_out_lift >= min_lift)
    )
    return (
        candidates.withColumn("tested", explode_outer("conditions"))
        .withColumn("others", array_remove("conditions", col("tested")))
        .join(parent_rules, ["step_no", "others"], "left")
        .groupBy(*candidates.columns)
        .agg(F.min(zeroifnull(z_score)).alias("z_score"))
        .join(baselines, "step_no")
        .where(meets_thresholds | (F.size("conditions") == 0))
        .select(
            "step_no",
            coalesce(
                nullif(array_join("conditions", " and "), lit("")), lit(BASELINE_RULE)
            ).alias("rule"),
            "sessions",
            "dropped",
            "drop_rate",
            lift.alias("lift"),
            "z_score",
            "held_out_sessions",
            "held_out_drop_rate",
            held_out_lift.alias("held_out_lift"),
        )
    )


def _z_score(
    sample_rate: str, sample_size: str, population_rate: str, population_size: str
) -> Column:
    """Return the z-score of a sample rate against the population rate, with a finite population correction."""
    variance_factor = try_divide(lit(1), sample_size) - try_divide(
        lit(1), population_size
    )
    variance = col(population_rate) * (1 - col(population_rate)) * variance_factor
    return try_divide(col(sample_rate) - col(population_rate), sqrt(variance))
