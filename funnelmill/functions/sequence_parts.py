"""Evaluate the sequence rule on a token list split into consecutive parts, so no task needs the whole list.

Each part is summarized by its prefix and a transition table that maps every possible entry state to an exit state.
A state holds the number of ``pieces`` matched and the unconsumed suffix of the list so far, since a piece containing
``_`` may match across the comma between two parts. ``pieces`` is always the output of ``steps.step_pieces``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_union,
    coalesce,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from funnelmill.functions.arrays import evaluate_once
from funnelmill.functions.steps import match_end


def summarize_part(tokens: Column, pieces: Column) -> Column:
    """Return a part's prefix and exit states. A part no longer than the longest piece is just stored verbatim."""
    exit_states = transform(
        _entry_states(pieces),
        lambda entry: _match_pieces(tokens, pieces, entry[0], entry[1] + 1),
    )
    is_long = length(tokens) > _max_piece_length(pieces)
    return struct(
        left(tokens, _max_piece_length(pieces)).alias("head"),
        when(is_long, exit_states).alias("exits"),
    )


def sequence_depth_from_parts(
    summaries: Column, pieces: Column, step_count: Column
) -> Column:
    """Compute the funnel depth of the whole list from its ordered part summaries."""

    def apply_part(state: Column, part: Column) -> Column:
        match_count = state["found"]
        comma_pos = length(state["tail"]) + 1
        boundary_text = concat_ws(",", state["tail"], part["head"])
        piece = get(pieces, match_count)
        end = match_end(
            left(boundary_text, comma_pos + length(piece["text"]) - 1), lit(1), piece
        )
        entry = when(end.isNull(), array(match_count, lit(0))).otherwise(
            array(match_count + 1, end - 1 - comma_pos)
        )
        exit_state = get(
            part["exits"],
            (array_position(_entry_states(pieces), entry) - 1).cast("int"),
        )
        return coalesce(
            exit_state, _match_pieces(boundary_text, pieces, match_count, lit(1))
        )

    final_state = aggregate(
        summaries, _make_state(lit(0), lit(None).cast("string")), apply_part
    )
    return coalesce(get(pieces, final_state["found"])["step_no"] - 1, step_count)


def _make_state(match_count: Column, tail: Column) -> Column:
    return struct(match_count.alias("found"), tail.alias("tail"))


def _max_piece_length(pieces: Column) -> Column:
    return coalesce(
        array_max(transform(pieces["text"], lambda text: length(text))), lit(0)
    )


def _entry_states(pieces: Column) -> Column:
    """Enumerate all pairs of (pieces matched on entering a part, characters of the part consumed by the last match)."""

    def cross_boundary_states(text: Column, index: Column) -> Column:
        reversed_chars = split(reverse(text), "")
        return transform(
            reversed_chars,
            lambda char, consumed: when(
                char.isin("_", ","), array(index + 1, consumed)
            ),
        )

    aligned_states = transform(
        sequence(lit(0), size(pieces)), lambda match_count: array(match_count, lit(0))
    )
    return array_union(
        aligned_states,
        array_compact(flatten(transform(pieces["text"], cross_boundary_states))),
    )


def _match_pieces(
    tokens: Column, pieces: Column, match_count: Column, start: Column
) -> Column:
    """Match the pieces after the first ``match_count`` from position ``start`` and return the resulting state."""

    def match_next(acc: Column, piece: Column) -> Column:
        def advance(end: Column) -> Column:
            return array(
                acc[0] + end.isNotNull().cast("int"), coalesce(end, acc[1]), end
            )

        return evaluate_once(
            when(acc[2].isNotNull(), match_end(tokens, acc[2], piece)), advance
        )

    def to_exit_state(acc: Column) -> Column:
        return _make_state(
            acc[0], right(substr(tokens, acc[1]), _max_piece_length(pieces))
        )

    # Accumulator: [pieces matched, end of the last match, next search position (null after a failed match)].
    return aggregate(
        F.slice(pieces, match_count + 1, size(pieces)),
        array(match_count, start, start),
        match_next,
        to_exit_state,
    )
