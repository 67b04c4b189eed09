"""Replay archived lines through a streaming job in arrival order, for example for a backfill."""

import math
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.times import epoch_seconds, epoch_to_timestamp_ntz
from funnelmill.settings import MAX_BATCH_LINES, overridden
from funnelmill.sources.files import Location
from funnelmill.streaming.landing import StreamingJobFolder, stream_landed_table

StreamingJob = Callable[[DataFrame, StreamingJobFolder], Iterable[StreamingQuery]]

# On a local file system a plain rename is atomic. Spark's default checkpoint file manager would spawn several
# subprocesses there for every small file.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def send_heartbeat(inbox: Location, epoch_s: int) -> None:
    """Write a heartbeat to ``inbox``, signaling that no more rows will have a ``landed_at`` before ``epoch_s``."""
    heartbeat = inbox.spark.range(0, 1, 1, 1).select(
        epoch_to_timestamp_ntz(lit(epoch_s)).alias("landed_at")
    )
    heartbeat.write.parquet(inbox.path, mode="append")


def replay(
    lines: DataFrame,
    job: StreamingJob,
    folder: Location,
    min_batches: int = 3,
    close_after: int = 0,
) -> StreamingJobFolder:
    """Write ``lines`` to an inbox in equal ``landed_at`` intervals, and run the job in ``folder`` on each batch.

    The number of batches scales with the input to keep their size bounded. The job stops after every batch and
    resumes from its checkpoint for the next. If ``close_after`` is set, the last batch ends with a heartbeat
    that many seconds after the last line.
    """
    spark = folder.spark
    inbox = folder / "inbox"
    landed_at = col("landed_at")
    line_count, first_s, last_s = lines.agg(
        count("*"), epoch_seconds(F.min(landed_at)), epoch_seconds(F.max(landed_at))
    ).first()
    required_batches = math.ceil(
        line_count / (MAX_BATCH_LINES.of(spark) * spark.sparkContext.defaultParallelism)
    )
    target = StreamingJobFolder(folder)
    if not line_count:
        return target

    num_batches = max(min_batches, required_batches)
    # Pad the range by one second at each end to cover truncated fractional seconds.
    boundaries = [
        first_s - 1 + (last_s - first_s + 2) * index // num_batches
        for index in range(num_batches + 1)
    ]
    with overridden(spark, _CHECKPOINT_FILE_MANAGER_CONF if folder.is_on_disk else {}):
        for start, end in pairwise(boundaries):
            batch_df = lines.where(
                (landed_at >= epoch_to_timestamp_ntz(lit(start)))
                & (landed_at < epoch_to_timestamp_ntz(lit(end)))
            )
            batch_df.write.parquet(inbox.path, mode="append")
            if close_after and end == boundaries[-1]:
                send_heartbeat(inbox, end + close_after)
            await_all(job(stream_landed_table(inbox), target))
    return target
