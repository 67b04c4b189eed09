"""Global row numbers and running totals without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from funnelmill.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_global_position(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order_by`` ascending with nulls first.

    Rows are numbered within each range partition, then offset by the row counts of preceding partitions.
    The sorted rows are materialized because recomputing the sort could change the partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    start_position = _partition_offset(sorted_df, partition_id, lit(1)) + 1
    return sorted_df.withColumn(
        name, start_position + col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add a running total of integer ``value_col`` by ascending ``order_by``, including the current row and its ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(name, spark_partition_id())
    )
    local_total = zeroifnull(
        F.sum(value_col).over(Window.partitionBy(name).orderBy(*order_by))
    )
    return partitioned_df.withColumn(
        name, _partition_offset(partitioned_df, col(name), col(value_col)) + local_total
    )


def _partition_offset(df: DataFrame, partition_id: Column, value: Column) -> Column:
    """Return the sum of ``value`` over all partitions preceding each row's partition."""
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index) or 0 for index in range(max(totals, default=0))), initial=0
    )
    return get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
