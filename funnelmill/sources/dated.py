"""Parquet tables partitioned by ``event_dt``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmill.sources.changeovers import (
    list_pending_changeovers,
    complete_pending_changeovers,
)
from funnelmill.sources.files import Location, TemporaryFolder, move_all

DATE_PARTITION_PREFIX = "event_dt="
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_partition_name() -> Column:
    """Return the name of each row's date partition folder."""
    return concat(
        lit(DATE_PARTITION_PREFIX),
        coalesce(col("event_dt").cast("string"), lit(_NULL_DATE_PARTITION)),
    )


def count_rows_per_date(rows: DataFrame, weight: str | None = None) -> dict[str, int]:
    """Return the row count, or the sum of the ``weight`` column, keyed by ``date_partition_name``."""
    return dict(
        rows.groupBy(date_partition_name()).agg(F.sum(weight or lit(1))).collect()
    )


def to_struct_type(schema: str | StructType) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per date."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def date_writer(
    rows: DataFrame,
    order_cols: Sequence[str] = (),
    above: Sequence[str] = (),
    range_cols: Sequence[str | Column] = (),
) -> DataFrameWriter:
    """Return a writer that produces a few well-sized files per date, each sorted by ``order_cols``.

    A small date partition is written by one task and a large one by many. Rows are range-partitioned if
    ``range_cols`` is given, and rebalanced otherwise. ``above`` lists partition columns that precede ``event_dt``.
    """
    partition_cols = [*above, "event_dt"]
    repartitioned_df = (
        rows.repartitionByRange(*partition_cols, *range_cols)
        if range_cols
        else rows.hint("rebalance", *partition_cols)
    )
    return repartitioned_df.sortWithinPartitions(
        *partition_cols, *order_cols
    ).write.partitionBy(*partition_cols)


def write_by_date(
    rows: DataFrame, table: Location, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a new date-partitioned table and read it back."""
    date_writer(rows, order_cols).parquet(table.path)
    return read_by_date(table, rows.schema)


def replace_dates(rows: DataFrame, table: Location) -> None:
    """Overwrite the date partitions present in ``rows``, leaving all other partitions untouched."""
    complete_pending_changeovers(table)
    date_writer(rows).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(table.path)


def append_by_date(rows: DataFrame, table: Location) -> None:
    """Append ``rows`` to their date partitions.

    The files are staged in a folder unique to this call, because an in-place append would also commit
    anything that a previously killed job left in the table's ``_temporary`` folder.
    """
    complete_pending_changeovers(table)
    with TemporaryFolder(table) as staging:
        date_writer(rows).parquet((staging / "rows").path)
        move_all(plan_file_moves(staging / "rows", table))


def plan_file_moves(
    staged_table: Location, table: Location
) -> list[tuple[Location, Location]]:
    """Return (source, target) pairs mapping each staged file to the same date partition of ``table``."""
    partitions = staged_table.children(DATE_PARTITION_PREFIX)
    return [
        (file, table / partition.name / file.name)
        for partition in partitions
        for file in partition.children("part-")
    ]


def read_by_date(table: Location, schema: str | StructType) -> DataFrame:
    """Read a table partitioned by ``event_dt``, or return an empty DataFrame if it does not exist.

    Changeovers that were committed but interrupted are read as if they had completed.
    """
    schema = to_struct_type(schema)
    if not table.exists():
        return create_empty_df(table.spark, schema)
    df = table.spark.read.schema(schema).parquet(table.path).select(*schema.names)
    for changeover in list_pending_changeovers(table):
        outdated_partitions = [folder.name for folder in changeover.outdated()]
        df = df.where(~date_partition_name().isin(outdated_partitions)).union(
            read_by_date(changeover.new, schema)
        )
    return df
