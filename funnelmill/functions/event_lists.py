"""Encode and decode a session's timed event list, serialized as ``[time,token],[time,token]``.

A decoded list is an array of (``epoch_s``, ``event``) structs. The serialized format has no escaping:
a token may contain commas and brackets, but not the separator ``],[`` itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    concat,
    instr,
    length,
    lit,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from funnelmill.functions.times import TIME_LENGTH, parse_time, time_text

ITEM_SEPARATOR = r"\],\["
# Serialized length of an item excluding its token: a timestamp, a comma and two brackets.
ITEM_OVERHEAD = TIME_LENGTH + len("[,]")


def encode_plain(items: Column) -> Column:
    """Serialize items as ``token,token``."""
    return array_join(items["event"], ",")


def item_text(epoch_s: Column, token: Column) -> Column:
    """Format an item as ``time,token``. These strings sort by time, then by token."""
    return concat(time_text(epoch_s), lit(","), token)


def join_item_texts(item_texts: Column) -> Column:
    """Join one or more ``item_text`` values into ``[time,token],[time,token]``."""
    return concat(lit("["), array_join(item_texts, "],["), lit("]"))


def encode_timed(items: Column) -> Column:
    """Serialize one or more items as ``[time,token],[time,token]``."""
    return join_item_texts(
        transform(items, lambda item: item_text(item["epoch_s"], item["event"]))
    )


def split_raw_items(events: Column) -> Column:
    """Split a list into ``time,token`` strings. Null input or a missing outer bracket yields an empty array."""
    inner_text = substring(events, 2, length(events) - 2)
    is_bracketed = events.startswith("[") & events.endswith("]")
    return when(is_bracketed, split(inner_text, ITEM_SEPARATOR)).otherwise(array())


def decode_timed(events: Column, include_tokens: Sequence[str] | None = None) -> Column:
    """Parse an event list in stored order, dropping items that lack a comma or a valid timestamp.

    ``include_tokens`` restricts the result to those tokens, which avoids parsing the timestamps of all others.
    """

    def extract_token(item: Column) -> Column:
        return substr(item, instr(item, ",") + 1)

    def should_include(item: Column) -> Column:
        return (
            item.contains(",")
            if include_tokens is None
            else extract_token(item).isin(list(include_tokens)) & item.contains(",")
        )

    def parse_item(item: Column) -> Column:
        return struct(
            parse_time(item).alias("epoch_s"), extract_token(item).alias("event")
        )

    items = transform(F.filter(split_raw_items(events), should_include), parse_item)
    return F.filter(items, lambda item: item["epoch_s"].isNotNull())


def latest_time(items: Column, token: str | Column) -> Column:
    """Return the latest timestamp of a token in a decoded list, or null if it does not occur."""
    return array_max(F.filter(items, lambda item: item["event"] == token)["epoch_s"])
