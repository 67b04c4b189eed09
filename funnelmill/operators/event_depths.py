"""Compute sequence and timed funnel depths directly from events, without a rollup and for sessions of any size."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, struct, when

from funnelmill.functions.arrays import evaluate_once, int_array
from funnelmill.functions.event_lists import encode_plain
from funnelmill.functions.sequence_parts import (
    sequence_depth_from_parts,
    summarize_part,
)
from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    matches_in_order,
    split_step_pieces,
    sequence_depth,
    step_list,
    step_pieces,
    timed_depth,
)
from funnelmill.scaling.folds import (
    MinMaxAggregate,
    OrderedFold,
    chained,
    fold_in_order,
)
from funnelmill.schema import SESSION_KEYS


def may_match_step(steps: Sequence[str]) -> Column:
    """Return whether the ``event`` token alone contains a step or a ``%``-delimited piece of one."""
    pieces = dict.fromkeys(piece for piece in split_step_pieces(steps) if piece)
    return reduce(
        or_, (matches_in_order(col("event"), [piece]) for piece in pieces), lit(False)
    )


def get_step_split_points(steps: Sequence[str]) -> list[tuple[str, str]]:
    """Return the (left, right) substrings around each position in the steps that could match a comma delimiter."""
    return [
        split_point
        for piece in split_step_pieces(steps)
        for split_point in pairwise(re.split("[_,]", piece))
    ]


def _may_span_tokens(events: DataFrame, steps: Sequence[str]) -> bool:
    """Return whether token suffixes and prefixes in the events match any pair from ``get_step_split_points``."""
    token = col("event")
    boundary_checks = [
        bool_or(token.endswith(left)) & bool_or(token.startswith(right))
        for left, right in get_step_split_points(steps)
    ]
    return bool(boundary_checks) and any(events.agg(*boundary_checks).first())


def compute_sequence_depths_from_events(
    events: DataFrame,
    steps: Steps,
    keys: Sequence[str] = SESSION_KEYS,
    **min_max_aggs: MinMaxAggregate,
) -> DataFrame:
    """Compute the sequence funnel ``depth`` and each of ``min_max_aggs`` per session (or other ``keys``).

    Oversized sessions are processed in hourly chunks. Only tokens that contain a step are collected, unless a step
    could span multiple tokens in the data, as ``page_cart`` can.
    """
    steps = step_list(steps)
    pieces = split_step_pieces(steps)
    item = struct("epoch_s", "event")

    def compute_depth(items: Column) -> Column:
        return sequence_depth(encode_plain(items), steps)

    def count_matched_pieces(items: Column, already_matched: int) -> Column:
        return already_matched + sequence_depth(
            encode_plain(items), pieces[already_matched:]
        )

    if _may_span_tokens(events, steps):
        pieces_col = step_pieces(lit(steps))
        fold = OrderedFold(
            whole=compute_depth,
            part=lambda items: evaluate_once(
                encode_plain(items), lambda tokens: summarize_part(tokens, pieces_col)
            ),
            combine=lambda summaries: sequence_depth_from_parts(
                summaries, pieces_col, lit(len(steps))
            ),
            telling_copies=len(pieces) + len(get_step_split_points(steps)),
        )
    else:
        item = when(may_match_step(steps), item)
        depth_by_match_count = int_array(
            [
                *(depth for depth, step in enumerate(steps) for _ in step.split("%")),
                len(steps),
            ]
        )
        fold = OrderedFold(
            whole=compute_depth,
            part=lambda items: array(
                *(
                    count_matched_pieces(items, offset)
                    for offset in range(len(pieces) + 1)
                )
            ),
            combine=lambda parts: depth_by_match_count[chained(parts)],
            telling_copies=len(pieces),
        )
    return fold_in_order(events, keys, item, fold, "depth", **min_max_aggs)


def step_time_columns(step_count: int) -> list[Column]:
    """Return the columns produced by ``step_time_aggregates``."""
    return [col(f"step{step_no}_s") for step_no in range(1, step_count + 1)]


def step_time_aggregates(steps: Sequence[str]) -> list[Column]:
    """Build aggregates for each step's latest time. Map-side partial aggregation lets them handle any group size."""
    return [
        F.max(when(col("event") == step, col("epoch_s"))).alias(f"step{step_no}_s")
        for step_no, step in enumerate(steps, 1)
    ]


def compute_timed_depths_from_events(
    events: DataFrame,
    steps: Steps,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    keys: Sequence[str] = SESSION_KEYS,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Compute step times, timed ``depth`` and the extra aggregates in ``further`` per session (or other ``keys``)."""
    steps = step_list(steps)
    step_times = events.groupBy(*keys).agg(*step_time_aggregates(steps), *further)
    return step_times.withColumn(
        "depth", timed_depth(step_time_columns(len(steps)), window_minutes)
    )
