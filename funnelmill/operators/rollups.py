"""Session rollups: one row per session with its full event list, dated by its first event.

The event list has three formats. *Plain* is ``token,token`` and is used for sequence funnels. *Timed* is
``[time,token],[time,token]`` and is used for timed funnels. *Typed* is an array of (ts, event) and supports both.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from funnelmill.functions.event_lists import (
    decode_timed,
    encode_plain,
    encode_timed,
    item_text,
    join_item_texts,
)
from funnelmill.functions.times import DAY, bucket_index, epoch_to_date, time_text
from funnelmill.scaling.folds import OrderedFold, fold_in_order
from funnelmill.scaling.ordering import split_into_sorted_pieces
from funnelmill.schema import (
    PIECE_COLUMNS,
    ROLLUP_COLUMNS,
    ROLLUP_DETAILS,
    SESSION_KEYS,
    TEXT_ROLLUP_SCHEMA,
    TYPED_ROLLUP_SCHEMA,
)
from funnelmill.settings import MAX_LIST_EVENTS

Encoder = Callable[[Column], Column]


def _build_detail_columns(
    first_s: Column, last_s: Column, events: Column, encode_time: Encoder
) -> dict[str, Column]:
    return dict(
        zip(
            ROLLUP_DETAILS,
            (epoch_to_date(first_s), encode_time(first_s), encode_time(last_s), events),
        )
    )


@dataclass(frozen=True)
class RollupFormat:
    """The schema and encoders of a rollup format.

    Attributes:
        schema: The rollup schema.
        item: Builds a list item from an event's epoch seconds and token that sorts by time, then token.
        encode: Encodes sorted items as an event list.
        join: Concatenates several encoded event lists.
        write_time: Converts a session's start or end from epoch seconds to its stored representation.
    """

    schema: str
    item: Callable[[Column, Column], Column]
    encode: Encoder
    join: Encoder
    write_time: Encoder

    def whole(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one row per session."""
        second = col("epoch_s")
        fold = OrderedFold(whole=self.encode, part=self.encode, combine=self.join)
        item = self.item(second, col("event"))
        event_lists = fold_in_order(
            events,
            SESSION_KEYS,
            item,
            fold,
            "events",
            first_s=(F.min, second),
            last_s=(F.max, second),
        )
        return self._with_details(event_lists, col("events")).select(*ROLLUP_COLUMNS)

    def in_pieces(
        self, events: DataFrame, sample: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate each session into one row per ``MAX_LIST_EVENTS`` events. See the ``pieces`` module."""
        item = self.item(col("epoch_s"), col("event"))
        pieces = split_into_sorted_pieces(
            events, SESSION_KEYS, item, MAX_LIST_EVENTS.of(events.sparkSession), sample
        )
        return self._with_details(pieces, self.encode(col("items"))).select(
            *ROLLUP_COLUMNS, *PIECE_COLUMNS
        )

    def _with_details(self, sessions: DataFrame, events: Column) -> DataFrame:
        return sessions.withColumns(
            _build_detail_columns(
                col("first_s"), col("last_s"), events, self.write_time
            )
        )


def _join_with_commas(event_lists: Column) -> Column:
    return array_join(event_lists, ",")


def _format_day_start(second: Column) -> Column:
    return time_text(bucket_index(second, DAY) * DAY)


def _cast_to_typed_items(items: Column) -> Column:
    return items.cast("array<struct<ts: timestamp, event: string>>")


PLAIN = RollupFormat(
    TEXT_ROLLUP_SCHEMA, struct, encode_plain, _join_with_commas, _format_day_start
)
TIMED = RollupFormat(
    TEXT_ROLLUP_SCHEMA, item_text, join_item_texts, _join_with_commas, time_text
)
TYPED = RollupFormat(
    TYPED_ROLLUP_SCHEMA, struct, _cast_to_typed_items, flatten, timestamp_seconds
)


def plain_rollup(events: DataFrame) -> DataFrame:
    """Build a plain rollup. Session start and end times are truncated to midnight."""
    return PLAIN.whole(events)


def timed_rollup(events: DataFrame) -> DataFrame:
    """Build a timed rollup with one-second precision."""
    return TIMED.whole(events)


def typed_rollup(events: DataFrame) -> DataFrame:
    """Build a typed rollup, with times stored as timestamps."""
    return TYPED.whole(events)


def _is_typed(rollup: DataFrame) -> bool:
    return dict(rollup.dtypes)["events"] != "string"


def rollup_items(rollup: DataFrame, only: Sequence[str] | None = None) -> Column:
    """Return the (``epoch_s``, ``event``) items of a timed or typed rollup. Tokens not in ``only`` may be omitted."""
    if _is_typed(rollup):
        return col("events").cast("array<struct<epoch_s: bigint, event: string>>")
    return decode_timed(col("events"), only)


def may_have_token(rollup: DataFrame, *tokens: str) -> Column:
    """Build a cheap prefilter for sessions in a timed or typed rollup that contain any of ``tokens``.

    False positives are possible, but false negatives are not.
    """
    if _is_typed(rollup):
        return lit(True)
    if len(tokens) == 1:
        return col("events").contains(f",{tokens[0]}]")
    return exists(
        lit([f",{token}]" for token in tokens]),
        lambda suffix: col("events").contains(suffix),
    )


def rollup_tokens(rollup: DataFrame) -> Column:
    """Return the tokens of a plain or typed rollup as a comma-separated string."""
    return encode_plain(col("events")) if _is_typed(rollup) else col("events")


def timed_detail_columns(items: Column) -> dict[str, Column]:
    """Build the non-key columns of a timed rollup from sorted items."""
    seconds = items["epoch_s"]
    return _build_detail_columns(
        array_min(seconds), array_max(seconds), encode_timed(items), time_text
    )


def to_timed_rollup(rollup: DataFrame) -> DataFrame:
    """Convert a typed rollup to the timed format."""
    with_items = rollup.withColumn("items", rollup_items(rollup))
    return with_items.withColumns(timed_detail_columns(col("items"))).drop("items")


def filter_latest_run(rollups: DataFrame) -> DataFrame:
    """Return the rows with the maximum ``run_id``."""
    return rollups.where(col("run_id") == rollups.agg(F.max("run_id")).scalar())


def explode_events(rollup: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Explode event lists into one row per event, with a 1-based ``event_no`` in stored order."""
    return rollup.select(
        *keys, posexplode(rollup_items(rollup)).alias("index", "item")
    ).select(
        *keys,
        (col("index") + 1).alias("event_no"),
        timestamp_seconds("item.epoch_s").alias("ts"),
        "item.event",
    )


def build_step_index(rollup: DataFrame) -> DataFrame:
    """Compute the latest timestamp and occurrence count per session and token, which is all timed funnels need.

    Each session is already a single row, so its items are grouped with array functions to avoid a shuffle.
    """
    items_by_token = transform(
        rollup_items(rollup), lambda item: struct(item["event"], item["epoch_s"])
    )
    items, end_indices = col("items"), col("ends")

    def mark_group_end(item: Column, index: Column) -> Column:
        return when(~get(items, index + 1)["event"].eqNullSafe(item["event"]), index)

    def build_index_entry(end_index: Column, group_index: Column) -> Column:
        return struct(
            items[end_index]["event"].alias("event"),
            timestamp_seconds(items[end_index]["epoch_s"]).alias("last_ts"),
            (end_index - coalesce(get(end_indices, group_index - 1), lit(-1)))
            .cast("bigint")
            .alias("occurrences"),
        )

    return (
        rollup.withColumn("items", sort_array(items_by_token))
        .withColumn("ends", array_compact(transform(items, mark_group_end)))
        .select(
            *SESSION_KEYS, "event_dt", inline(transform(end_indices, build_index_entry))
        )
        .select(*SESSION_KEYS, "event", "event_dt", "last_ts", "occurrences")
    )
