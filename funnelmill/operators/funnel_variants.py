"""Event-level funnels with stricter or looser rules than the standard sequence and timed funnels.

No variant needs to process an oversized session in a single task. Variants without a time limit carry a small
state between events, so hourly chunks can be processed independently and then merged. The others use time slices.
"""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from funnelmill.functions.arrays import evaluate_once, int_array
from funnelmill.functions.steps import Steps, step_list
from funnelmill.functions.times import HOUR, WEEK, bucket_index, epoch_to_date
from funnelmill.operators.funnels import count_funnel
from funnelmill.operators.parsing import filter_signed_in
from funnelmill.scaling.folds import OrderedFold, chained, fold_in_order
from funnelmill.scaling.frames import with_column_evaluated_once
from funnelmill.scaling.hot_keys import limit_duplicates, transform_by_group_size
from funnelmill.schema import EVENT_COLUMNS, SESSION_KEYS


class _StateMachine:
    """A finite state machine, defined by a Python function and compiled to a transition table that Spark can run.

    ``transition(state, token)`` returns the next state. Any token not in ``tokens`` is passed as None.
    """

    def __init__(self, start: Hashable, tokens: Sequence[str], transition: Callable):
        self._tokens = list(dict.fromkeys(tokens))
        self._states = [start]
        self._table = []
        state_ids = {start: 0}
        for state in self._states:
            for token in (None, *self._tokens):
                next_state = transition(state, token)
                if next_state not in state_ids:
                    state_ids[next_state] = len(self._states)
                    self._states.append(next_state)
                self._table.append(state_ids[next_state])

    def run(
        self,
        events: DataFrame,
        event_filter: Column,
        telling_copies: int,
        outputs: Sequence[str],
    ) -> DataFrame:
        """Process the events matching ``event_filter`` and return the ``outputs`` of each session's final state."""
        table = int_array(self._table)
        tokens = lit(self._tokens)

        def encode_tokens(items: Column) -> Column:
            return transform(
                items, lambda item: array_position(tokens, item["event"]).cast("int")
            )

        def run_from_state(inputs: Column, start: Column) -> Column:
            return aggregate(
                inputs,
                start,
                lambda state, token_id: table[
                    state * (len(self._tokens) + 1) + token_id
                ],
            )

        def run_from_each_state(inputs: Column) -> Column:
            return transform(
                int_array(range(len(self._states))),
                lambda start: run_from_state(inputs, start),
            )

        fold = OrderedFold(
            whole=lambda items: run_from_state(encode_tokens(items), lit(0)),
            part=lambda items: evaluate_once(encode_tokens(items), run_from_each_state),
            combine=chained,
            telling_copies=telling_copies,
        )
        final_states = fold_in_order(
            events,
            SESSION_KEYS,
            when(event_filter, struct("epoch_s", "event")),
            fold,
            "state",
        )
        output_lookups = {
            name: int_array(getattr(state, name) for state in self._states)
            for name in outputs
        }
        return final_states.withColumns(
            {name: values[col("state")] for name, values in output_lookups.items()}
        )


class _FunnelProgress(NamedTuple):
    """Steps completed in the current ``attempt``, in the best one (``depth``), and ignoring resets (``unbroken``)."""

    attempt: int = 0
    depth: int = 0
    unbroken: int = 0


def compute_consecutive_funnel(events: DataFrame, steps: Steps) -> DataFrame:
    """Compute a funnel that allows no other events between steps. Consecutive duplicate tokens count once."""
    steps = step_list(steps)

    def transition(state: _FunnelProgress, token: str | None) -> _FunnelProgress:
        if state.attempt and token == steps[state.attempt - 1]:
            return state
        seen = [*steps[: state.attempt], token]
        attempt = max(
            k
            for k in range(min(len(seen), len(steps)) + 1)
            if seen[len(seen) - k :] == steps[:k]
        )
        return _FunnelProgress(attempt, max(state.depth, attempt))

    depths = _StateMachine(_FunnelProgress(), steps, transition).run(
        events, lit(True), telling_copies=1, outputs=["depth"]
    )
    return count_funnel(depths, len(steps))


def compute_funnel_with_exclusions(
    events: DataFrame, steps: Steps, exclusions: Sequence[str]
) -> DataFrame:
    """Count, per step, the sessions that ``passed`` it with no intervening exclusion event, and those ``excluded``.

    A session is excluded if it reaches the step, but every path to that step contains an exclusion event.
    """
    steps = step_list(steps)
    if set(steps) & set(exclusions):
        raise ValueError("a token cannot be both a step and forbidden")

    def advance(depth: int, token: str | None) -> int:
        return depth + (steps[depth : depth + 1] == [token])

    def transition(state: _FunnelProgress, token: str | None) -> _FunnelProgress:
        attempt = 0 if token in exclusions else advance(state.attempt, token)
        return _FunnelProgress(
            attempt, max(state.depth, attempt), advance(state.unbroken, token)
        )

    tokens = [*steps, *exclusions]
    depths = _StateMachine(_FunnelProgress(), tokens, transition).run(
        events,
        col("event").isin(tokens),
        telling_copies=len(steps),
        outputs=["depth", "unbroken"],
    )
    counts = [
        struct(
            lit(step_no).alias("step_no"),
            count_if(col("depth") >= step_no).alias("passed"),
            count_if((col("depth") < step_no) & (col("unbroken") >= step_no)).alias(
                "excluded"
            ),
        )
        for step_no in range(1, len(steps) + 1)
    ]
    return depths.agg(array(*counts).alias("counts")).select(inline("counts"))


def compute_total_window_funnel(
    events: DataFrame, steps: Steps, limit_seconds: int
) -> DataFrame:
    """Compute a funnel where any attempt in a session may complete the steps in order within ``limit_seconds`` total."""
    steps = step_list(steps)

    def update_start_times(start_times: Column, item: Column) -> Column:
        """Update ``start_times``, which holds the latest start of an attempt that reached each step in time."""
        epoch_s = item["epoch_s"]
        candidate_starts = [
            epoch_s,
            *(start_times[index] for index in range(len(steps) - 1)),
        ]
        updated_starts = [
            greatest(
                start_times[index],
                when(
                    (item["event"] == step) & (epoch_s - start <= limit_seconds), start
                ),
            )
            for index, (step, start) in enumerate(zip(steps, candidate_starts))
        ]
        return array(*updated_starts)

    def compute_depth(items: Column) -> Column:
        return size(
            array_compact(
                aggregate(items, _null_time_array(len(steps)), update_start_times)
            )
        )

    return _compute_best_attempt_funnel(events, steps, limit_seconds, compute_depth)


def compute_any_order_funnel(
    events: DataFrame, steps: Steps, limit_seconds: int
) -> DataFrame:
    """Compute a funnel where step K means any K distinct steps, in any order, within ``limit_seconds``."""
    steps = list(dict.fromkeys(step_list(steps)))

    def make_state(last_seen: Column, max_depth: Column) -> Column:
        return struct(last_seen.alias("last_seen"), max_depth.alias("best"))

    def update_state(acc: Column, item: Column) -> Column:
        epoch_s = item["epoch_s"]
        last_seen = [
            when(item["event"] == step, epoch_s).otherwise(acc["last_seen"][index])
            for index, step in enumerate(steps)
        ]
        steps_in_window = sum(
            when(epoch_s - time <= limit_seconds, 1).otherwise(0) for time in last_seen
        )
        return make_state(array(*last_seen), greatest(acc["best"], steps_in_window))

    def compute_depth(items: Column) -> Column:
        return aggregate(
            items, make_state(_null_time_array(len(steps)), lit(0)), update_state
        )["best"]

    return _compute_best_attempt_funnel(events, steps, limit_seconds, compute_depth)


def _null_time_array(length: int) -> Column:
    return array_repeat(lit(None).cast("bigint"), length)


def _compute_best_attempt_funnel(
    events: DataFrame,
    steps: list[str],
    limit_seconds: int,
    compute_depth: Callable[[Column], Column],
) -> DataFrame:
    """Compute a funnel of attempts lasting at most ``limit_seconds``. ``compute_depth`` takes sorted step events."""
    epoch_s = col("epoch_s")
    is_step = col("event").isin(steps)
    items = sort_array(collect_list(when(is_step, struct("epoch_s", "event"))))

    def aggregate_by_session(df: DataFrame) -> DataFrame:
        return df.groupBy(*SESSION_KEYS).agg(compute_depth(items).alias("depth"))

    def aggregate_by_overlapping_slices(df: DataFrame) -> DataFrame:
        # Each slice also includes events just past its end, so every attempt fits in the slice where it starts.
        width = max(HOUR, 4 * limit_seconds)
        slices = explode(
            sequence(
                bucket_index(epoch_s - limit_seconds, width),
                bucket_index(epoch_s, width),
            )
        )
        masked_events = df.select(
            *SESSION_KEYS,
            when(is_step, epoch_s).otherwise(0),
            when(is_step, col("event"))
        )
        return (
            limit_duplicates(masked_events.toDF(*EVENT_COLUMNS), len(steps))
            .withColumn("slice", slices)
            .groupBy(*SESSION_KEYS, "slice")
            .agg(compute_depth(items).alias("depth"))
            .groupBy(*SESSION_KEYS)
            .agg(F.max("depth").alias("depth"))
        )

    return count_funnel(
        transform_by_group_size(
            events, SESSION_KEYS, aggregate_by_session, aggregate_by_overlapping_slices
        ),
        len(steps),
    )


def compute_user_step_times(events: DataFrame, steps: Steps) -> DataFrame:
    """Return the ``times`` of the steps reached in order by each signed-in user who completes the first step.

    A user enters the funnel once, at their first occurrence of step 1. Each later step uses its earliest
    occurrence, in any session, at or after the previous step's time.
    """
    steps = step_list(steps)
    empty_times = _null_time_array(0)

    def collect_step_times(items: Column, completed_steps: Column) -> Column:
        def append_if_next_step(times: Column, item: Column) -> Column:
            is_next = item["step"] == completed_steps + size(times)
            return when(is_next, array_append(times, item["epoch_s"])).otherwise(times)

        return aggregate(items, empty_times, append_if_next_step)

    fold = OrderedFold(
        whole=lambda items: collect_step_times(items, lit(0)),
        part=lambda items: transform(
            int_array(range(len(steps) + 1)),
            lambda depth: collect_step_times(items, depth),
        ),
        combine=lambda parts: aggregate(
            parts, empty_times, lambda times, part: concat(times, part[size(times)])
        ),
        telling_copies=1,
    )
    step_events = (
        filter_signed_in(events)
        .where(col("event").isin(steps))
        .select(
            "user_id", "epoch_s", "event", posexplode(lit(steps)).alias("step", "token")
        )
        .where(col("event") == col("token"))
    )
    users = fold_in_order(
        step_events, ["user_id"], struct("epoch_s", "step"), fold, "times"
    )
    return with_column_evaluated_once(users, "times", col("times")).where(
        size("times") > 0
    )


def compute_user_funnel(
    events: DataFrame, steps: Steps, limit_seconds: int = WEEK, by: Sequence[str] = ()
) -> DataFrame:
    """Count users reaching each step within ``limit_seconds``, per entry date. See ``compute_user_step_times``.

    ``by`` lists additional grouping columns, which must be constant across a user's events.
    """
    entry_time = get("times", 0)
    users = compute_user_step_times(events, steps)
    if by:
        users = users.join(events.select("user_id", *by).distinct(), "user_id")
    depth = size(F.filter("times", lambda time: time - entry_time <= limit_seconds))
    depths = users.withColumns({"entry_dt": epoch_to_date(entry_time), "depth": depth})
    return count_funnel(depths, len(step_list(steps)), by=["entry_dt", *by]).drop(
        "total_events"
    )
