"""The two funnel matching rules. Each computes a session's *depth*: the number of leading steps it completes.

Sequence rule: the steps occur in the session's comma-joined tokens as substrings, in order and
without overlap. Within a step, ``%`` matches any string and ``_`` matches one character.

Timed rule: a step's time is the latest occurrence of that exact token in the session. Each hop between consecutive
steps must take 0 to ``window_minutes`` whole minutes, truncated toward zero, so -59 seconds still passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    nullif,
    nullifzero,
    position,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.functions.times import MINUTE

DEFAULT_WINDOW_MINUTES = 30

Steps = str | Sequence[str]


def step_list(steps: Steps | None, at_least: int = 1) -> list[str]:
    """Parse and validate steps given as a list or a comma-separated string, ignoring trailing commas."""
    if isinstance(steps, str):
        text = steps.rstrip(",")
        steps = text.split(",") if text else []
    if len(steps or ()) < at_least:
        raise ValueError(
            f"this funnel needs at least {at_least} step(s), got {steps!r}"
        )
    return list(steps)


def split_steps(text: Column) -> Column:
    """Split a comma-separated string column into steps; null if there are none."""
    return split(nullif(rtrim(text, lit(",")), lit("")), ",")


def _count_leading_true(conditions: Sequence[Column]) -> Column:
    """Count the true conditions before the first false or null one; later conditions are not evaluated."""
    failures = [
        when(~condition.eqNullSafe(True), index)
        for index, condition in enumerate(conditions)
    ]
    return coalesce(*failures, lit(len(conditions)))


def split_step_pieces(steps: Sequence[str]) -> list[str]:
    """Split all steps on ``%`` into the pieces that the sequence rule matches in order."""
    return [piece for step in steps for piece in step.split("%")]


def _escape_regex_char(char: str) -> str:
    if char == "_":
        return "."
    return char if char.isalnum() else rf"\x{{{ord(char):x}}}"


def matches_in_order(text: Column, steps: Sequence[str]) -> Column:
    """Check whether ``text`` matches all steps under the sequence rule.

    The leftmost match of a piece always leaves the most room for the next. Atomic groups commit to it,
    which keeps matching linear where ``LIKE '%a%b%c%'`` would backtrack through every combination.
    """
    pieces = split_step_pieces(steps)
    if len(pieces) == 1 and "_" not in pieces[0]:
        return text.contains(pieces[0])
    return text.rlike(
        "(?s)^"
        + "".join(
            f"(?>.*?{''.join(map(_escape_regex_char, piece))})" for piece in pieces
        )
    )


def sequence_depth(text: Column, steps: Sequence[str]) -> Column:
    """Compute the funnel depth under the sequence rule; 0 for null text."""
    return _count_leading_true(
        [matches_in_order(text, steps[:count]) for count in range(1, len(steps) + 1)]
    )


def wildcard_regex(step: Column) -> Column:
    """Convert a step column to a regex that matches from the start of the input through the step's leftmost match."""
    escaped = regexp_replace(step, r"[^\w%]", r"\\$0")
    pattern = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit("(?s)^(?>.*?"), pattern, lit(")"))


def longest_literal(step: Column) -> Column:
    """Return a step's longest wildcard-free substring. Text that does not contain it cannot match the step."""
    literals = transform(
        split(step, "[%_]"), lambda text: struct(length(text), text.alias("text"))
    )
    return array_max(literals)["text"]


def step_pieces(steps: Column) -> Column:
    """Split an array of steps on ``%`` into the non-empty pieces used by ``sequence_depth_by_row``."""

    def split_step(step: Column, index: Column) -> Column:
        return transform(
            array_remove(split(step, "%"), ""),
            lambda piece: struct(
                (index + 1).alias("step_no"),
                piece.alias("text"),
                when(piece.contains("_"), wildcard_regex(piece)).alias("regex"),
            ),
        )

    return flatten(transform(steps, split_step))


def match_end(text: Column, start: Column, piece: Column) -> Column:
    """Return the position after the leftmost match of a ``step_pieces`` element from ``start``; null if no match."""
    literal_end = nullifzero(position(piece["text"], text, start)) + length(
        piece["text"]
    )
    consumed = regexp_substr(substr(text, start), piece["regex"])
    return when(piece["regex"].isNull(), literal_end).otherwise(
        start + length(consumed)
    )


def sequence_depth_by_row(text: Column, pieces: Column, step_count: Column) -> Column:
    """Compute the funnel depth under the sequence rule for per-row steps, given as ``step_pieces``."""

    def match_next(start: Column, piece: Column) -> Column:
        # The accumulator is the next search position or, once a piece fails to match, its negated step_no.
        return when(start < 0, start).otherwise(
            coalesce(match_end(text, start, piece), -piece["step_no"])
        )

    depth = aggregate(
        pieces,
        lit(1),
        match_next,
        lambda end: when(end < 0, -end - 1).otherwise(step_count),
    )
    return when(text.isNull(), 0).otherwise(depth)


def hop_seconds_range(window_minutes: int) -> tuple[int, int]:
    """Return the minimum and maximum allowed hop duration in seconds."""
    return 1 - MINUTE, (window_minutes + 1) * MINUTE - 1


def is_hop_within_window(
    prev_time: Column, next_time: Column, window_minutes: int | Column
) -> Column:
    """Check whether the hop between two step times is within the window; null if either is missing."""
    return ((next_time - prev_time) / MINUTE).cast("bigint").between(0, window_minutes)


def timed_depth(
    times: Sequence[Column], window_minutes: int | Column = DEFAULT_WINDOW_MINUTES
) -> Column:
    """Compute the funnel depth under the timed rule from one timestamp per step (null for a missing step)."""
    hop_checks = [
        is_hop_within_window(prev_time, next_time, window_minutes)
        for prev_time, next_time in zip(times, times[1:])
    ]
    return _count_leading_true([times[0].isNotNull(), *hop_checks])


def timed_depth_by_row(times: Column, window_minutes: Column) -> Column:
    """Compute the funnel depth under the timed rule from a variable-length array of step times per row."""

    def make_state(depth: Column, time: Column) -> Column:
        return struct(depth.alias("depth"), time.cast("bigint").alias("time"))

    def advance(acc: Column, time: Column) -> Column:
        # A failed hop sets the time to null, so all later hops fail too.
        in_window = is_hop_within_window(acc["time"], time, window_minutes)
        return when(in_window, make_state(acc["depth"] + 1, time)).otherwise(
            make_state(acc["depth"], lit(None))
        )

    def compute_depth(step_times: Column) -> Column:
        first = get(step_times, 0)
        return aggregate(
            F.slice(step_times, 2, size(step_times)),
            make_state(first.isNotNull().cast("int"), first),
            advance,
        )["depth"]

    return evaluate_once(times, compute_depth)
