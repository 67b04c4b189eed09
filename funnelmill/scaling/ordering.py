"""Skew-tolerant ``row_number`` and ``lag`` within a session or user."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    max_by,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from funnelmill.functions.times import bucket_index
from funnelmill.scaling.frames import get_shuffle_partitions
from funnelmill.scaling.hot_keys import (
    GroupTransform,
    transform_by_group_size,
    deduplicate_with_counts,
    hour_slice,
)
from funnelmill.settings import MAX_GROUP_ROWS
from funnelmill.sources.scratch import materialize

Lags = Mapping[str, tuple[str, int]]
Minima = Mapping[str, Column]


def with_ordered_group_columns(
    rows: DataFrame,
    keys: Sequence[str],
    then_by: Sequence[str] = ("event",),
    lags: Lags | None = None,
    minima: Minima | None = None,
    then: GroupTransform = lambda df: df,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, plus optional lag and group minimum columns.

    Args:
        rows: input rows. Only ``keys``, ``epoch_s`` and ``then_by`` are retained in the result.
        keys: the grouping columns.
        then_by: tie-breaker columns for rows with the same ``epoch_s``.
        lags: maps each output column name to (source column, lag offset).
        minima: maps each output column name to an expression whose minimum is taken over the whole group.
        then: a follow-up per-group transform. Passing it here avoids a second shuffle of the small groups.
    """
    lags, minima = lags or {}, minima or {}
    order_cols = ["epoch_s", *then_by]

    def build_lag_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return {
            name: lag(column, offset).over(window)
            for name, (column, offset) in lags.items()
        }

    def transform_small_groups(small_df: DataFrame) -> DataFrame:
        # Lead with a hash of the keys: Spark sorts fastest on a numeric prefix that distinguishes the groups.
        partition_cols = ["_group", *keys]
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        group_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        min_cols = {
            name: F.min(value).over(group_window) for name, value in minima.items()
        }
        return (
            small_df.select(*keys, *order_cols)
            .withColumn("_group", xxhash64(*keys))
            .withColumns(
                {
                    "position": row_number().over(window).cast("bigint"),
                    **build_lag_columns(*partition_cols),
                    **min_cols,
                }
            )
            .drop("_group")
        )

    def transform_large_groups(large_df: DataFrame) -> DataFrame:
        size = MAX_GROUP_ROWS.of(rows.sparkSession)
        overlap = max((offset for _, offset in lags.values()), default=0)
        blocks_df = _expand_runs_to_blocks(
            _numbered_runs(large_df, keys, order_cols, minima), keys, size, overlap
        )
        is_past_overlap = col("position") > col("_block") * size
        return (
            blocks_df.withColumns(build_lag_columns("_block", *keys))
            .where(is_past_overlap)
            .drop("_block", "_total")
        )

    return transform_by_group_size(
        rows,
        keys,
        lambda df: then(transform_small_groups(df)),
        lambda df: then(transform_large_groups(df)),
        gather=True,
    )


def split_into_sorted_pieces(
    events: DataFrame,
    keys: Sequence[str],
    item: Column,
    size: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Sort each group's events by time and token and split them into pieces of ``size``. The last may be smaller.

    Each output row has the ``keys``, a 1-based ``piece`` number, the sorted ``items``, and the group's ``pieces``,
    ``first_s`` and ``last_s``. ``item`` must have the same sort order as the events. ``sample`` is passed to
    ``transform_by_group_size``.
    """
    epoch_s = col("epoch_s")
    items = sort_array(collect_list(item)).alias("items")

    def split_small_groups(small_df: DataFrame) -> DataFrame:
        piece_count = ceil(count("*") / size).cast("int").alias("pieces")
        piece_items = expr(
            f"if(pieces = 1, items, slice(items, (piece - 1) * {size} + 1, {size}))"
        )
        return (
            small_df.groupBy(*keys)
            .agg(
                items,
                piece_count,
                F.min(epoch_s).alias("first_s"),
                F.max(epoch_s).alias("last_s"),
            )
            .withColumn("piece", expr("explode(sequence(1, pieces))"))
            .withColumn("items", piece_items)
        )

    def split_large_groups(large_df: DataFrame) -> DataFrame:
        runs_df = _numbered_runs(
            large_df,
            keys,
            ["epoch_s", "event"],
            {"first_s": epoch_s, "last_s": -epoch_s},
        )
        piece_count = ceil(F.max("_total") / size).cast("int").alias("pieces")
        return (
            _expand_runs_to_blocks(runs_df, keys, size, overlap=0)
            .groupBy(*keys, "_block")
            .agg(
                items,
                piece_count,
                F.min("first_s").alias("first_s"),
                (-F.min("last_s")).alias("last_s"),
            )
            .withColumn("piece", (col("_block") + 1).cast("int"))
            .drop("_block")
        )

    return transform_by_group_size(
        events, keys, split_small_groups, split_large_groups, sample=sample
    )


def _numbered_runs(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], minima: Minima
) -> DataFrame:
    """Return one row per run of duplicates, with its ``_first`` and ``_last`` position and the group size ``_total``.

    Runs are numbered within hourly buckets, so the only window over a whole group sees one row per hour.
    """
    runs_df = materialize(
        deduplicate_with_counts(rows.select(*keys, *order_cols, hour_slice()))
    )
    group_window = Window.partitionBy(*keys)
    hourly_df = (
        runs_df.groupBy(*keys, "_hour")
        .agg(
            F.sum("_copies").alias("_rows"),
            *(F.min(value).alias(name) for name, value in minima.items()),
        )
        .select(
            *keys,
            "_hour",
            (F.sum("_rows").over(group_window.orderBy("_hour")) - col("_rows")).alias(
                "_earlier"
            ),
            F.sum("_rows").over(group_window).alias("_total"),
            *(F.min(name).over(group_window).alias(name) for name in minima),
        )
    )
    running_window = (
        Window.partitionBy("_hour", *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs_df.join(hourly_df, ["_hour", *keys])
        .withColumn("_last", col("_earlier") + F.sum("_copies").over(running_window))
        .withColumn("_first", col("_last") - col("_copies") + 1)
        .drop("_hour", "_earlier", "_copies")
    )


def _expand_runs_to_blocks(
    runs_df: DataFrame, keys: Sequence[str], size: int, overlap: int
) -> DataFrame:
    """Explode runs into blocks of ``size`` rows, each prefixed with the preceding ``overlap`` rows."""
    first = col("_first")
    last = col("_last")
    block_start = col("_block") * size
    positions = sequence(
        greatest(first, block_start + 1 - overlap), least(last, block_start + size)
    )
    return (
        runs_df.withColumn(
            "_block",
            explode(
                sequence(
                    bucket_index(first - 1, size),
                    bucket_index(last - 1 + overlap, size),
                )
            ),
        )
        .repartition(get_shuffle_partitions(runs_df), *keys, "_block")
        .withColumn("position", explode(positions))
        .drop("_first", "_last")
    )


def forward_fill(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls in a column with the group's most recent non-null value, with no lookback limit.

    ``df`` must have one row per group and ``epoch_s``. The only window over a whole group sees one row per hour.
    """
    df = df.withColumn("_hour", hour_slice())
    is_not_null = col(column).isNotNull()
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = (
        df.groupBy(*keys, "_hour")
        .agg(max_by(column, when(is_not_null, col("epoch_s"))).alias(column))
        .select(
            *keys,
            "_hour",
            F.last(column, ignorenulls=True).over(prior_hours_window).alias("_carried"),
        )
    )
    last_in_hour = F.last(column, ignorenulls=True).over(
        Window.partitionBy(*keys, "_hour").orderBy("epoch_s")
    )
    filled_df = df.join(hourly_df, [*keys, "_hour"]).withColumn(
        column, coalesce(last_in_hour, "_carried")
    )
    return filled_df.drop("_hour", "_carried")
