"""Streaming sources for landed log lines, and the preprocessing shared by all streaming jobs.

A landed line has ``file_name``, ``landed_at`` (UTC) and ``line``. A row whose ``line`` is null is a
*heartbeat*: it signals that no more rows will arrive with an earlier ``landed_at``, which lets windows
close while the input is idle or after it has ended.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, timestamp_seconds, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelmill.functions.times import HOUR, epoch_seconds, epoch_to_timestamp_ntz
from funnelmill.operators.parsing import parse_lines, filter_rejected
from funnelmill.schema import LANDED_SCHEMA
from funnelmill.settings import overridden
from funnelmill.sources.dated import create_empty_df
from funnelmill.sources.files import Location
from funnelmill.sources.logs import resolve_glob_patterns, source_file_name

MAX_DELAY = 48 * HOUR
UNTIMELY_REASON = "untimely"

# By default Spark ignores files more than a week older than the newest file.
_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
# When no output waits for the watermark, state can be evicted in the next batch, so no-data batches are unnecessary.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_landed_table(inbox: Location) -> DataFrame:
    """Stream Parquet files with ``LANDED_SCHEMA`` as they arrive in ``inbox``."""
    return (
        inbox.spark.readStream.schema(LANDED_SCHEMA)
        .options(**_SOURCE_OPTIONS)
        .parquet(inbox.path)
    )


def stream_log_files(
    folder: Location, pattern: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from the log files and folders matching ``pattern``, oldest file first.

    ``landed_at`` is the file's modification time. Names starting with ``_`` or ``.`` mark files still being written.
    """
    reader = folder.spark.readStream.options(
        **_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.text(*resolve_glob_patterns(folder, pattern)).select(
        source_file_name(folder).alias("file_name"),
        epoch_to_timestamp_ntz(unix_seconds("_metadata.file_modification_time")).alias(
            "landed_at"
        ),
        col("value").alias("line"),
    )


def is_heartbeat() -> Column:
    """Return a predicate for heartbeat rows, which have a null ``line``."""
    return col("line").isNull()


def parse_lines_with_delay_check(lines: DataFrame, max_delay: int) -> DataFrame:
    """Parse lines, also rejecting those that land before their event time or over ``max_delay`` seconds after it."""
    epoch_s = col("epoch_s")
    is_on_time = col("landed_at").between(
        epoch_to_timestamp_ntz(epoch_s), epoch_to_timestamp_ntz(epoch_s + max_delay)
    )
    return parse_lines(lines).withColumn(
        "reason", coalesce("reason", when(~is_on_time, UNTIMELY_REASON))
    )


def get_watermarked_events(
    lines: DataFrame, max_delay: int, wanted: Column | None = None
) -> DataFrame:
    """Return heartbeats and the on-time events matching the optional ``wanted`` filter, watermarked on ``ts``.

    Heartbeats have a null ``session_id``. Late and future-dated lines are dropped first, so clock skew cannot
    advance the watermark. It stays just behind the oldest event time that can still arrive on time.
    """
    event_filter = (
        col("reason").isNull() if wanted is None else col("reason").isNull() & wanted
    )
    epoch_s = when(is_heartbeat(), epoch_seconds(col("landed_at"))).otherwise(
        col("epoch_s")
    )
    return (
        parse_lines_with_delay_check(lines, max_delay)
        .where(event_filter | is_heartbeat())
        .withColumn("ts", timestamp_seconds(epoch_s))
        .withWatermark("ts", f"{max_delay + 1} seconds")
    )


@dataclass(frozen=True)
class StreamingJobFolder:
    """The folder holding a streaming job's ``table``, ``quarantine`` and checkpoints.

    A job restarted on the same folder resumes from its checkpoints. With a trigger ``interval`` such as
    '5 minutes' it keeps running; otherwise it processes the available data and stops.

    State is kept in RocksDB because two days of events do not fit in executor heap memory.
    """

    folder: Location
    interval: str | None = None

    @property
    def table(self) -> Location:
        return self.folder / "table"

    @property
    def quarantine(self) -> Location:
        return self.folder / "quarantine"

    def writer(self, df: DataFrame, sink_name: str = "table") -> DataStreamWriter:
        """Return a stream writer with this job's trigger and a separate checkpoint location per ``sink_name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.folder / "progress" / sink_name
        return df.writeStream.option("checkpointLocation", checkpoint_dir.path).trigger(
            **trigger
        )

    def append(self, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append each row to the table exactly once. The file sink's metadata log tracks the committed files."""
        with overridden(self.folder.spark, _ROCKSDB_STATE_STORE_CONF):
            return (
                self.writer(df)
                .partitionBy(*partition_by)
                .start(self.table.path, format="parquet")
            )

    def on_change(
        self, stateful_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``write_batch`` with each micro-batch's output rows and ID."""
        with overridden(
            self.folder.spark, _ROCKSDB_STATE_STORE_CONF | _DISABLE_NO_DATA_BATCHES_CONF
        ):
            return (
                self.writer(stateful_df)
                .outputMode("update")
                .foreachBatch(write_batch)
                .start()
            )

    def set_aside(self, parsed_df: DataFrame) -> StreamingQuery:
        """Append each rejected line to the quarantine exactly once, with its rejection reason."""
        rejected_df = (
            filter_rejected(parsed_df)
            .where(~is_heartbeat())
            .select("file_name", "landed_at", "line", "reason")
        )
        return self.writer(rejected_df, "quarantine").start(
            self.quarantine.path, format="parquet"
        )

    def read_appended(self, schema: str) -> DataFrame:
        """Read the rows that ``append`` has committed so far."""
        spark = self.folder.spark
        empty_df = create_empty_df(spark, schema)
        if not (self.table / "_spark_metadata").children():
            return empty_df
        return (
            spark.read.schema(schema).parquet(self.table.path).select(*empty_df.columns)
        )
