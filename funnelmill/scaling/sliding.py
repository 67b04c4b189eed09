"""Sliding-window sums and minima in linear time, without a window over all rows of a key.

Spark re-aggregates a sliding frame for every row, which is quadratic for a hot key. This module splits time
into blocks of the frame's length. Any frame is then a suffix of one block plus a prefix of the next,
and both are running aggregates (van Herk, 1992).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    when,
)

from funnelmill.functions.times import bucket_index


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: Column,
    span: int,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key aggregates over the window from ``time - span`` to ``time``, inclusive.

    Pre-aggregate ``df`` by key and time, so that each window partition holds at most two frames' worth of
    timestamps. For a forward-looking window, negate ``time``.
    """
    block_width = span + 1
    from_prev_block = col("_carried")
    replicated_df = df.withColumn(
        "_carried", explode(array(lit(False), lit(True)))
    ).withColumns(
        {
            "_block": bucket_index(time, block_width) + from_prev_block.cast("int"),
            "_offset": pmod(time, lit(block_width)),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    agg_cols = {}
    for name, value in (sums or {}).items():
        agg_cols[name] = F.sum(when(~from_prev_block, value).otherwise(0)).over(
            prefix_window
        ) + coalesce(F.sum(when(from_prev_block, value)).over(suffix_window), lit(0))
    for name, value in (minima or {}).items():
        agg_cols[name] = least(
            F.min(when(~from_prev_block, value)).over(prefix_window),
            F.min(when(from_prev_block, value)).over(suffix_window),
        )
    return (
        replicated_df.withColumns(agg_cols)
        .where(~from_prev_block)
        .drop("_carried", "_block", "_offset")
    )
