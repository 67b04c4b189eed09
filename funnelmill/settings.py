"""Size limits read from the Spark config. They tune how a job executes and never affect its results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden in the Spark session config under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A session or user with more rows than this is split across several tasks.
MAX_GROUP_ROWS = ConfigLimit("spark.funnelmill.maxGroupRows", 20_000)
# Target rows per task when partitioning sessions or users that are not split.
# Fewer tasks are used if shuffling to that many would cost more memory than it saves.
MAX_TASK_ROWS = ConfigLimit("spark.funnelmill.maxTaskRows", 500_000)
# A rollup run stores each event list in pieces of this many events.
MAX_LIST_EVENTS = ConfigLimit("spark.funnelmill.maxListEvents", 100_000)
# A table is broadcast or collected only if its measured size is within this limit.
MAX_LOCAL_BYTES = ConfigLimit("spark.funnelmill.maxLocalBytes", 64 * 2**20)
# The lines of a gzip file above this size are repartitioned before parsing.
MAX_GZIP_BYTES = ConfigLimit("spark.funnelmill.maxGzipBytes", 256 * 2**20)
# A log file with more lines than this is sorted and compressed by several tasks.
MAX_LOG_LINES = ConfigLimit("spark.funnelmill.maxLogLines", 200_000)
# Approximate maximum lines per core in each micro-batch when replaying archived lines.
MAX_BATCH_LINES = ConfigLimit("spark.funnelmill.maxBatchLines", 1_000_000)
# A streaming job compacts its output after this many micro-batches.
MAX_UNCOMPACTED_BATCHES = ConfigLimit("spark.funnelmill.maxLooseBatches", 50)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
