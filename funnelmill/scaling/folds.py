"""Reduce the time-ordered rows of each session or user to one value, regardless of group size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from funnelmill.scaling.frames import get_shuffle_partitions, with_column_evaluated_once
from funnelmill.scaling.hot_keys import (
    transform_by_group_size,
    deduplicate_with_counts,
    hour_slice,
)

# An extra aggregate computed alongside a fold: (``F.min`` or ``F.max``, input expression).
MinMaxAggregate = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class OrderedFold:
    """Functions that reduce a group's sorted items to one value.

    Attributes:
        whole: reduces the full item array of a regular group.
        part: computes a partial result for one hour of an oversized group.
        combine: merges the time-ordered array of partial results, producing the same result as ``whole``.
        telling_copies: if set, the maximum number of identical items that can affect the result. ``part``
            receives at most this many copies of each item, which bounds the size of an hourly bucket.
    """

    whole: Callable[[Column], Column]
    part: Callable[[Column], Column]
    combine: Callable[[Column], Column]
    telling_copies: int | None = None


def chained(parts: Column) -> Column:
    """Implement ``combine`` for a small state machine, where each part is an array of end states indexed by start state."""
    return aggregate(parts, lit(0), lambda state, transitions: transitions[state])


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    item: Column,
    fold: OrderedFold,
    name: str,
    **min_max_aggs: MinMaxAggregate
) -> DataFrame:
    """Return one row per group, with the fold result in column ``name`` and a column for each of ``min_max_aggs``.

    ``item`` must sort by ``epoch_s`` first and be null for rows that the fold should ignore.
    """

    def fold_regular_groups(regular_df: DataFrame) -> DataFrame:
        extra_aggs = [
            agg_fn(value).alias(column)
            for column, (agg_fn, value) in min_max_aggs.items()
        ]
        grouped_df = regular_df.groupBy(*keys).agg(
            _collect_sorted(item).alias(name), *extra_aggs
        )
        return grouped_df.withColumn(name, fold.whole(col(name)))

    def fold_oversized_groups(oversized_df: DataFrame) -> DataFrame:
        agg_inputs = [
            value.alias(column) for column, (_, value) in min_max_aggs.items()
        ]
        extra_aggs = [
            agg_fn(col(column)).alias(column)
            for column, (agg_fn, _) in min_max_aggs.items()
        ]
        # Deduplicate before the shuffle and sort, then expand the items by their counts afterwards.
        counts = deduplicate_with_counts(
            oversized_df.select(*keys, hour_slice(), item.alias(name), *agg_inputs),
            fold.telling_copies,
        )
        # Hourly buckets are small but expensive. A fixed partition count stops Spark coalescing them into one task.
        hourly_df = (
            counts.repartition(get_shuffle_partitions(df), *keys, "_hour")
            .groupBy(*keys, "_hour")
            .agg(
                _collect_sorted(
                    when(col(name).isNotNull(), struct(name, "_copies"))
                ).alias("_runs"),
                *extra_aggs
            )
        )
        items = flatten(
            transform(
                "_runs", lambda run: array_repeat(run[name], run["_copies"].cast("int"))
            )
        )
        return (
            with_column_evaluated_once(hourly_df, name, items)
            .withColumn(name, fold.part(col(name)))
            .groupBy(*keys)
            .agg(
                fold.combine(_collect_sorted(struct("_hour", name))[name]).alias(name),
                *extra_aggs
            )
        )

    return transform_by_group_size(df, keys, fold_regular_groups, fold_oversized_groups)


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
