"""Operations on stored rollups, which split sessions into pieces to support any session length.

Each row has a 1-based ``piece`` index and its session's total number of ``pieces``. It holds one chunk of the event
list, while all other columns describe the whole session. Nearly every session fits in one piece. These functions
also accept rollups without the two piece columns, where each row is a complete session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from funnelmill.functions.sequence_parts import (
    sequence_depth_from_parts,
    summarize_part,
)
from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    step_list,
    step_pieces,
)
from funnelmill.operators.event_depths import compute_timed_depths_from_events
from funnelmill.operators.funnels import with_sequence_depth, with_timed_depth
from funnelmill.operators.rollups import RollupFormat, rollup_items, rollup_tokens
from funnelmill.scaling.frames import union_all, with_column_evaluated_once
from funnelmill.scaling.lookups import look_up
from funnelmill.schema import EVENT_COLUMNS, PIECE_COLUMNS, ROLLUP_COLUMNS, SESSION_KEYS
from funnelmill.sources.scratch import materialize

_DATED_SESSION = (*SESSION_KEYS, "event_dt")


def with_piece_columns(rollup: DataFrame) -> DataFrame:
    """Add the piece columns to the rollup if they are missing."""
    return (
        rollup
        if "pieces" in rollup.columns
        else rollup.withColumns(dict.fromkeys(PIECE_COLUMNS, lit(1)))
    )


def filter_first_pieces(rollup: DataFrame) -> DataFrame:
    """Return one row per session, for operations that do not need event lists."""
    return rollup.where("piece = 1") if "pieces" in rollup.columns else rollup


def split_by_piece_count(rollup: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split a rollup into single-piece sessions and the rows of multi-piece sessions (None if there are none).

    Parquet statistics reveal whether multi-piece sessions exist without scanning the rows.
    """
    if "pieces" not in rollup.columns or rollup.where("pieces > 1").count() == 0:
        return rollup.drop(*PIECE_COLUMNS), None
    return rollup.where("pieces = 1").drop(*PIECE_COLUMNS), rollup.where("pieces > 1")


def collect_in_piece_order(value: Column) -> Column:
    """Build an aggregate expression that collects ``value`` from a session's pieces, ordered by piece index."""
    return sort_array(collect_list(struct("piece", value.alias("value"))))["value"]


def reassemble_sessions(rollup: DataFrame, rollup_format: RollupFormat) -> DataFrame:
    """Return one row per session. Only this function builds a long session's full list, which fails above 2 GB."""
    single_piece, multi_piece = split_by_piece_count(rollup)
    if multi_piece is None:
        return single_piece
    merged_events = rollup_format.join(collect_in_piece_order(col("events"))).alias(
        "events"
    )
    return single_piece.unionByName(
        multi_piece.groupBy(*single_piece.drop("events").columns).agg(merged_events)
    )


def extract_rollup_events(
    rollup: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Explode a timed or typed rollup into one row per event."""
    return rollup.select(*keys, inline(rollup_items(rollup, only)))


def compute_sequence_depths_from_pieces(
    rollup: DataFrame, steps: Steps, summed: Sequence[str] = ()
) -> DataFrame:
    """Return each session's keys, ``event_dt``, sequence funnel ``depth`` and totals of the ``summed`` columns."""
    steps = step_list(steps)
    single_piece, multi_piece = split_by_piece_count(rollup)
    depth_dfs = [with_sequence_depth(single_piece, steps)]
    if multi_piece is not None:
        step_fragments = step_pieces(lit(steps))
        summaries = collect_in_piece_order(
            summarize_part(col("tokens"), step_fragments)
        )
        sessions = with_column_evaluated_once(
            multi_piece, "tokens", rollup_tokens(multi_piece)
        ).groupBy(*_DATED_SESSION)
        depth = sequence_depth_from_parts(
            summaries, step_fragments, lit(len(steps))
        ).alias("depth")
        depth_dfs.append(
            sessions.agg(depth, *(F.sum(name).alias(name) for name in summed))
        )
    return union_all([df.select(*_DATED_SESSION, "depth", *summed) for df in depth_dfs])


def compute_timed_depths_from_pieces(
    rollup: DataFrame,
    steps: Steps,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return each session's keys, ``event_dt``, timed funnel ``depth`` and totals of the ``summed`` columns."""
    single_piece, multi_piece = split_by_piece_count(rollup)
    depth_dfs = [with_timed_depth(single_piece, steps, window_minutes)]
    if multi_piece is not None:
        items = posexplode_outer(rollup_items(multi_piece, step_list(steps))).alias(
            "index", "item"
        )
        events = multi_piece.select(*_DATED_SESSION, *summed, items).select(
            "*", "item.*"
        )
        piece_sums = [
            F.sum(when(zeroifnull("index") == 0, col(name))).alias(name)
            for name in summed
        ]
        depth_dfs.append(
            compute_timed_depths_from_events(
                events, steps, window_minutes, _DATED_SESSION, piece_sums
            )
        )
    return union_all([df.select(*_DATED_SESSION, "depth", *summed) for df in depth_dfs])


def upsert_sessions(
    stored: DataFrame,
    events: DataFrame,
    rollup_format: RollupFormat,
    with_status: bool = True,
) -> DataFrame:
    """Upsert new events into a timed or typed rollup, setting ``status`` to 'kept', 'updated' or 'inserted'.

    Sessions without new events are left exactly as stored, even if corrupt. Omitting the status avoids a join.
    """
    stored, piece_keys = with_piece_columns(stored).select(
        *ROLLUP_COLUMNS, *PIECE_COLUMNS
    ), [*SESSION_KEYS, "piece"]
    matched_keys = materialize(
        stored.select(piece_keys).join(
            events.select(*SESSION_KEYS).distinct(), list(SESSION_KEYS), "left_semi"
        )
    )
    unchanged, matched = (
        stored.join(matched_keys, piece_keys, how) for how in ("left_anti", "left_semi")
    )
    rebuilt = rollup_format.in_pieces(
        events.select(*EVENT_COLUMNS).union(extract_rollup_events(matched))
    )
    if not with_status:
        return rebuilt.unionByName(unchanged)
    updated = matched_keys.where("piece = 1").select(
        *SESSION_KEYS, lit("updated").alias("status")
    )
    rebuilt = look_up(
        rebuilt, updated, SESSION_KEYS, spread_by=["piece"], how="left"
    ).fillna({"status": "inserted"})
    return rebuilt.unionByName(unchanged.withColumn("status", lit("kept")))
