"""Exact percentiles from a histogram of (value, count) rows."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def running_counts(
    keys: Sequence[str], value: Column, count: Column
) -> dict[str, Column]:
    """Return the per-key cumulative and total count columns required by ``percentile_from_histogram``."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value)
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "_up_to_here": F.sum(count).over(cumulative_window),
        "_in_all": F.sum(count).over(total_window),
    }


def percentile_from_histogram(value: Column, percent: int) -> Column:
    """Aggregate n values to their nearest-rank percentile: the value at ascending rank ceil(n * percent / 100)."""
    return F.min(when(col("_up_to_here") * 100 >= col("_in_all") * percent, value))
