"""DataFrame helpers for controlling expression evaluation and parallelism."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter and loop that uses it.
    Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would leave at least half the cores idle.

    Large tables already have enough input splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    jobs: Iterable[Callable[[], object]], max_workers: int = 4
) -> list:
    """Run independent jobs concurrently to use otherwise idle cores, and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        return [future.result() for future in [pool.submit(job) for job in jobs]]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
