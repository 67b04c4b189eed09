"""Size checks and lookup joins that broadcast a table only if it fits in memory."""

import math
from collections.abc import Iterator, Sequence

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from funnelmill.scaling.frames import union_all
from funnelmill.scaling.hot_keys import estimate_salt_counts
from funnelmill.settings import MAX_LOCAL_BYTES

BYTES_PER_VALUE = 8


def fits_in_memory(*tables: DataFrame) -> bool:
    """Return whether the tables combined are small enough to broadcast or collect. Triggers a scan of each."""
    return _measure_table_bytes(tables) <= MAX_LOCAL_BYTES.of(tables[0].sparkSession)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table on potentially skewed keys.

    Broadcasts the lookup table if it fits in memory, and otherwise falls back to ``salted_join``.
    """
    if fits_in_memory(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Perform a sort-merge join, salting hot keys to distribute their rows across tasks.

    The salt is a hash of ``spread_by``, whose values should vary within a key. Matching rows of ``table`` are
    replicated for each salt. Detecting hot keys requires an extra scan of ``rows``.
    """
    salt_count = estimate_salt_counts(rows, keys)
    if salt_count is None:
        return rows.join(table.hint("merge"), list(keys), how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), salt_count))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_blocks(
    table: DataFrame, work_bytes_per_row: int = 0
) -> Iterator[Broadcast]:
    """Broadcast a table to Python tasks as Arrow blocks, each sized to fit in memory.

    Usually yields one block, or none for an empty table. Rows are hash-partitioned into blocks, so they should
    be distinct. ``work_bytes_per_row`` is the additional working memory a task needs per row.
    """
    spark = table.sparkSession
    num_blocks = math.ceil(
        _measure_table_bytes([table], work_bytes_per_row) / MAX_LOCAL_BYTES.of(spark)
    )
    for block_id in range(num_blocks):
        block = table.where(
            pmod(F.hash(*table.columns), lit(num_blocks)) == block_id
        ).toArrow()
        if block.num_rows:
            yield spark.sparkContext.broadcast(block)


def _measure_table_bytes(
    tables: Sequence[DataFrame], extra_bytes_per_row: int = 0
) -> int:
    row_sizes = [
        table.select(
            sum(map(_value_bytes, table.schema), extra_bytes_per_row).alias("bytes")
        )
        for table in tables
    ]
    return union_all(row_sizes).agg(F.sum("bytes")).first()[0] or 0


def _value_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(BYTES_PER_VALUE)
    return zeroifnull(octet_length(value)) + BYTES_PER_VALUE
