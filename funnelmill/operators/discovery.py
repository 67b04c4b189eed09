"""Find candidate funnels by mining frequent sequential patterns of tokens from sessions.

Every prefix of a frequent pattern is frequent, so patterns grow by one token per pass over the sessions,
as in PrefixSpan (Pei et al., 2001). Each pass counts support within each partition using NumPy, and only
those counts are shuffled. Tokens are encoded as their indices in the sorted list of frequent tokens.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    flatten,
    get,
    lit,
    pandas_udf,
    posexplode,
    size,
    struct,
)

from funnelmill.scaling.folds import OrderedFold, fold_in_order
from funnelmill.scaling.frames import union_all
from funnelmill.scaling.lookups import BYTES_PER_VALUE, broadcast_blocks
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.scratch import materialize


def mine_frequent_funnels(
    events: DataFrame, min_support_pct: float = 3, max_length: int = 5
) -> DataFrame:
    """Find all patterns of 2 to ``max_length`` tokens that occur in at least ``min_support_pct`` percent of sessions.

    Each row has the tokens in ``step_1``, ``step_2`` and so on, and the support count in ``sessions``.
    ``confidence`` is that count divided by the support of the pattern without its last token.
    """
    if max_length < 2:
        raise ValueError("a candidate funnel has at least two steps")
    session_count, token_support = _count_frequent_tokens(events, min_support_pct)
    vocabulary = lit(list(token_support)).cast("array<string>")
    sessions = materialize(
        _encode_sessions(events, vocabulary, len(token_support), max_length)
    )

    levels = [
        events.sparkSession.range(0, 1, 1, 1)
        .select(
            posexplode(lit(list(token_support.values())).cast("array<bigint>")).alias(
                "number", "sessions"
            )
        )
        .select(
            array("number").alias("steps"),
            "sessions",
            lit(None).cast("double").alias("confidence"),
        )
    ]
    while len(levels) < max_length:
        prefix_blocks = broadcast_blocks(
            levels[-1], work_bytes_per_row=BYTES_PER_VALUE * len(token_support)
        )
        partial_counts = [
            _count_extensions(sessions, block, len(token_support))
            for block in prefix_blocks
        ]
        if not partial_counts:
            break
        frequent_patterns = (
            union_all(partial_counts)
            .groupBy("steps", "support", "number")
            .agg(F.sum("sessions").alias("sessions"))
            .where(col("sessions") * 100 >= session_count * min_support_pct)
            .selectExpr(
                "array_append(steps, number) AS steps",
                "sessions",
                "sessions / support AS confidence",
            )
        )
        levels.append(materialize(frequent_patterns))

    decoded_steps = [
        get(vocabulary, get("steps", index)).alias(f"step_{index + 1}")
        for index in range(max_length)
    ]
    return (
        union_all(levels)
        .where(size("steps") > 1)
        .select(*decoded_steps, "sessions", "confidence")
    )


def _count_frequent_tokens(
    events: DataFrame, min_support_pct: float
) -> tuple[int, dict[str, int]]:
    """Return the total session count and the session count of each token that meets the minimum support.

    The collected result does not grow with traffic: the number of frequent tokens is at most
    100 / ``min_support_pct`` times the average number of tokens per session.
    """
    token_support = materialize(
        events.groupingSets(
            [[*SESSION_KEYS, "event"], list(SESSION_KEYS)], *SESSION_KEYS, "event"
        )
        .agg(lit(1))
        .groupBy("event")
        .count()
    )
    total_sessions = token_support.agg(F.max("count")).scalar()
    frequent_tokens = dict(
        token_support.where(
            col("count") * 100 >= total_sessions * min_support_pct
        ).collect()
    )
    session_count = frequent_tokens.pop(None, 0)
    return session_count, dict(sorted(frequent_tokens.items()))


def _encode_sessions(
    events: DataFrame, vocabulary: Column, token_count: int, max_length: int
) -> DataFrame:
    """Encode each session's frequent tokens as ordered IDs in ``numbers``, dropping sessions with fewer than two."""
    prune_udf = _make_sequence_pruner(token_count, max_length)
    fold = OrderedFold(
        whole=lambda items: items["number"],
        part=lambda items: prune_udf(items["number"]),
        combine=lambda parts: prune_udf(flatten(parts)),
        telling_copies=max_length,
    )
    encoded = events.withColumn(
        "number", (array_position(vocabulary, col("event")) - 1).cast("int")
    )
    sessions = fold_in_order(
        encoded.where("number >= 0"),
        SESSION_KEYS,
        struct("epoch_s", "number"),
        fold,
        "numbers",
    )
    return sessions.select("numbers").where(size("numbers") > 1)


def _make_sequence_pruner(
    token_count: int, max_length: int
) -> Callable[[Column], Column]:
    """Build a UDF that prunes a sequence to bounded length, preserving all patterns of up to ``max_length`` tokens.

    ``min_lengths[t]`` is the length of the shortest pattern whose earliest match would end on the next event
    if that event were t. Events that can only end patterns longer than ``max_length`` are safe to drop.
    """

    def prune_sequence(token_ids: np.ndarray) -> list[int]:
        min_lengths, pruned = [1] * token_count, []
        for token_id in token_ids.tolist():
            length = min_lengths[token_id]
            if length <= max_length:
                min_lengths = [
                    min(other_length, length + 1) for other_length in min_lengths
                ]
                min_lengths[token_id] = length + 1
                pruned.append(token_id)
        return pruned

    @pandas_udf("array<int>")
    def prune_udf(sequences: pd.Series) -> pd.Series:
        return sequences.map(prune_sequence)

    return prune_udf


def _count_extensions(
    sessions: DataFrame, prefix_block: Broadcast, token_count: int
) -> DataFrame:
    """Count, per partition, the ``sessions`` supporting each one-token extension of the broadcast prefixes."""

    def count_batch(
        sequences: pa.ListArray, prefixes: list[tuple[int, ...]]
    ) -> np.ndarray:
        # Sessions are flattened into a single event array; all positions are indices into that array.
        token_ids = sequences.flatten().to_numpy()
        row_indices = sequences.value_parent_indices().to_numpy()
        positions = [
            np.flatnonzero(token_ids == token_id) for token_id in range(token_count)
        ]
        last_position = np.full((len(sequences), token_count), -1, np.int32)
        np.maximum.at(
            last_position,
            (row_indices, token_ids),
            np.arange(len(token_ids), dtype=np.int32),
        )
        all_rows = np.arange(len(sequences))

        @lru_cache(maxsize=64)
        def match_prefix(prefix: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            """Return the sessions that match the prefix and the position just after each one's earliest match."""
            if not prefix:
                return all_rows, np.searchsorted(row_indices, all_rows)
            rows, offsets = match_prefix(prefix[:-1])
            has_match = last_position[rows, prefix[-1]] >= offsets
            candidates = positions[prefix[-1]]
            return (
                rows[has_match],
                candidates[np.searchsorted(candidates, offsets[has_match])] + 1,
            )

        return np.array(
            [
                (last_position[rows] >= offsets[:, None]).sum(axis=0)
                for rows, offsets in map(match_prefix, prefixes)
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sort so that patterns with a common prefix are adjacent and reuse its cached matches.
        prefixes, supports = zip(
            *sorted(
                (tuple(row["steps"]), row["sessions"])
                for row in prefix_block.value.to_pylist()
            )
        )
        counts = np.zeros((len(prefixes), token_count), np.int64)
        for batch in batches:
            counts += count_batch(batch["numbers"], prefixes)
        prefix_indices, token_ids = np.nonzero(counts)
        yield pa.record_batch(
            {
                "steps": pa.array(prefixes, pa.list_(pa.int32())).take(prefix_indices),
                "support": pa.array(supports, pa.int64()).take(prefix_indices),
                "number": token_ids.astype(np.int32),
                "sessions": counts[prefix_indices, token_ids],
            }
        )

    return sessions.mapInArrow(
        count_partition, "steps array<int>, support bigint, number int, sessions bigint"
    )
