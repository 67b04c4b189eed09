"""Non-expiring keyed state that holds a compact summary of every session in a stream.

The summary is a list of aggregates (``tallies``), each with the event count and the first and last event time for one
``event`` and ``slot``. A session with too many aggregates for one state value, such as a monitoring bot's, is
*spilled*: the caller must persist its aggregates, and the state retains only a spilled flag.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from funnelmill.scaling.frames import with_column_evaluated_once
from funnelmill.schema import SESSION_KEYS
from funnelmill.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS

_AGGREGATE_FIELDS = (
    "event string, slot bigint, first_s bigint, last_s bigint, rows bigint"
)
AGGREGATE_SCHEMA = f"user_id string, session_id string, {_AGGREGATE_FIELDS}"
_OUTPUT_SCHEMA = f"user_id string, session_id string, tallies array<struct<{_AGGREGATE_FIELDS}, is_new boolean, is_spilled boolean>>"
_AGGREGATE_KEY_COLUMNS = [*SESSION_KEYS, "event", "slot"]
_VALUE_COLUMNS = ["first_s", "last_s", "rows"]
_SESSION_AGGREGATE_COLUMNS = ["event", "slot", *_VALUE_COLUMNS]


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session, event and slot."""
    return (
        tallies.groupBy(_AGGREGATE_KEY_COLUMNS)
        .agg(F.min("first_s"), F.max("last_s"), F.sum("rows"))
        .toDF(*_AGGREGATE_KEY_COLUMNS, *_VALUE_COLUMNS)
    )


def update_low_cardinality_aggregates(events: DataFrame) -> DataFrame:
    """Like ``update_session_aggregates``, but for low-cardinality ``event`` and ``slot``, with no per-session UDF call.

    Uses a built-in streaming aggregation and never spills. Each batch's aggregates are kept separately, so a session's
    state grows by a few entries for every batch in which it has events, regardless of the event count.
    """
    # The current timestamp is fixed per micro-batch and stays the same when the batch is replayed after a restart.
    batch_ts = current_timestamp()
    return (
        _merge_within_partitions(
            _pre_aggregate_events(events).repartition(*SESSION_KEYS)
        )
        .withColumn("batch", batch_ts)
        .groupBy(*SESSION_KEYS)
        .agg(
            collect_list(struct(*_SESSION_AGGREGATE_COLUMNS, "batch")).alias("tallies")
        )
        .select(*SESSION_KEYS, inline("tallies"))
        .select(
            *_AGGREGATE_KEY_COLUMNS,
            *_VALUE_COLUMNS,
            (col("batch") == batch_ts).alias("is_new"),
            lit(False).alias("is_spilled"),
        )
    )


def update_session_aggregates(events: DataFrame) -> DataFrame:
    """Update state and return the previous and new aggregates of each session in the batch.

    ``events`` must have a ``slot`` column. Output rows carry ``is_new`` and ``is_spilled`` flags. A spilled session's
    previous aggregates are emitted only once, in the batch that spills it.
    """
    max_aggregates = MAX_GROUP_ROWS.of(events.sparkSession)
    fields = [*_SESSION_AGGREGATE_COLUMNS, "is_new", "is_spilled"]
    output_index = pd.RangeIndex(1)
    output_columns = pd.Index(["answer"])

    def merge_aggregates(aggregates: Iterable[Iterable]) -> list[list]:
        values_by_key = {}
        for event, slot, first_s, last_s, row_count in aggregates:
            earliest, latest, total_count = values_by_key.get(
                (event, slot), (first_s, last_s, 0)
            )
            values_by_key[event, slot] = (
                min(earliest, first_s),
                max(latest, last_s),
                total_count + row_count,
            )
        return [[*key, *value] for key, value in values_by_key.items()]

    def update_state(
        session_key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_aggs, was_spilled = (
            json.loads(state.get[0]) if state.exists else ([], False)
        )
        new_aggs = merge_aggregates(
            json.loads(agg_json).values()
            for pdf in pdf_iter
            for _, agg_json in pdf.to_numpy().tolist()
        )
        merged_aggs = merge_aggregates(chain(previous_aggs, new_aggs))
        is_spilled = was_spilled or len(merged_aggs) > max_aggregates
        state.update((json.dumps([[] if is_spilled else merged_aggs, is_spilled]),))
        versions = ((False, previous_aggs), (True, new_aggs))
        flagged_aggs = [
            dict(zip(fields, [*row, is_new, is_spilled]))
            for is_new, rows in versions
            for row in rows
        ]
        output_json = json.dumps(
            {**json.loads(session_key[0]), "tallies": flagged_aggs}
        )
        yield pd.DataFrame(
            np.array([[output_json]], dtype=object),
            output_index,
            output_columns,
            dtype=object,
        )

    # Spark converts every column to and from pandas once per session, so serialize the fields as JSON to cut overhead.
    json_df = (
        _pre_aggregate_events(events)
        .select(
            _to_json(SESSION_KEYS).alias("session"),
            _to_json(_SESSION_AGGREGATE_COLUMNS).alias("tally"),
        )
        .groupBy("session")
        .applyInPandasWithState(
            update_state,
            "answer string",
            "tallies string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    parsed_df = with_column_evaluated_once(
        json_df, "answer", from_json("answer", _OUTPUT_SCHEMA, {"mode": "FAILFAST"})
    )
    return parsed_df.select("answer.*").select(*SESSION_KEYS, inline("tallies"))


def _pre_aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate events before the shuffle so that a hot session key does not overload the task holding its state."""
    per_event_df = events.select(
        *_AGGREGATE_KEY_COLUMNS, "epoch_s", "epoch_s", lit(1).cast("bigint")
    )
    return _merge_within_partitions(
        per_event_df.toDF(*_AGGREGATE_KEY_COLUMNS, *_VALUE_COLUMNS)
    )


def _merge_within_partitions(tallies: DataFrame) -> DataFrame:
    """Merge aggregates within each partition, ``MAX_TASK_ROWS`` rows at a time, without using streaming state."""
    max_rows = MAX_TASK_ROWS.of(tallies.sparkSession)
    agg_specs = list(zip(_VALUE_COLUMNS, ("min", "max", "sum")))

    def merge_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        merged_table = (
            pa.Table.from_batches(batches)
            .group_by(_AGGREGATE_KEY_COLUMNS, use_threads=False)
            .aggregate(agg_specs)
        )
        return merged_table.rename_columns(
            [*_AGGREGATE_KEY_COLUMNS, *_VALUE_COLUMNS]
        ).to_batches(max(map(len, batches)))

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield from merge_batches(buffer)
                buffer = []
        if buffer:
            yield from merge_batches(buffer)

    return tallies.mapInArrow(merge_partition, AGGREGATE_SCHEMA)


def _to_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
