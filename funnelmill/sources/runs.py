"""Outputs versioned by run, in folders named ``run_id=<number>``.

A run becomes visible to readers only once it is complete. After that it is immutable, except for data erasure.
"""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.types import StructType

from funnelmill.sources.dated import create_empty_df
from funnelmill.sources.files import Location

RUN_FOLDER_PREFIX = "run_id="


def run_id_of(folder: Location) -> int:
    """Parse the run ID from a run's folder name."""
    return int(folder.name.removeprefix(RUN_FOLDER_PREFIX))


@dataclass(frozen=True)
class RunStore:
    """A folder of numbered runs, where a higher ID means a later run."""

    folder: Location

    def location(self, run_id: int) -> Location:
        return self.folder / f"{RUN_FOLDER_PREFIX}{int(run_id)}"

    def has(self, run_id: int) -> bool:
        """Return whether the run exists and is complete."""
        return self.location(run_id).is_complete()

    def run_ids(self, after: int | None = None, before: int | None = None) -> list[int]:
        """List the IDs of complete runs, oldest first. ``after`` and ``before`` are optional exclusive bounds."""
        return [
            run_id
            for run_id in self._started(before)
            if (after is None or run_id > after) and self.has(run_id)
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the ID of the latest complete run, optionally limited to IDs below ``before``."""
        return next(filter(self.has, reversed(self._started(before))), None)

    def _started(self, before: int | None) -> list[int]:
        run_ids = map(run_id_of, self.folder.children(RUN_FOLDER_PREFIX))
        return sorted(run_id for run_id in run_ids if before is None or run_id < before)

    def new_run_id(self, requested_id: int | None = None) -> int:
        """Return ``requested_id``, which must not belong to a complete run, or generate an ID if none is given.

        A generated ID is the current time in epoch milliseconds or the latest run ID plus one, whichever is greater.
        """
        if requested_id is None:
            return max(time.time_ns() // 1_000_000, (self.latest() or 0) + 1)
        if self.has(requested_id):
            raise FileExistsError(
                f"run {requested_id} already exists in {self.folder.path}"
            )
        return requested_id

    @contextmanager
    def writing(self, run_id: int | None = None) -> Iterator[Location]:
        """Yield the folder for a new run, and mark it complete if the ``with`` block succeeds.

        Partial output from an interrupted attempt with the same ID is moved to a sibling folder for inspection.
        """
        run_id = self.new_run_id(run_id)
        run_dir = self.location(run_id)
        if run_dir.exists():
            self._set_aside(run_id)
        yield run_dir
        run_dir.mark_complete()

    def set_unfinished_aside(self) -> None:
        """Rename incomplete runs to free their IDs. Must not be called while a run is being written."""
        for run_id in self._started(None):
            if not self.has(run_id):
                self._set_aside(run_id)

    def _set_aside(self, run_id: int) -> None:
        self.location(run_id).move_to(
            self.folder / f"_unfinished-{run_id}-{uuid4().hex}"
        )

    def add(self, df: DataFrame, run_id: int | None = None) -> None:
        """Write ``df`` as a run of plain Parquet files. No-op if an earlier attempt already completed that run."""
        if run_id is None or not self.has(run_id):
            with self.writing(run_id) as run_dir:
                df.write.parquet(run_dir.path)

    def read_added(
        self, schema: str | StructType, run_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows written by ``add`` to the given runs (all complete runs by default)."""
        paths = [
            self.location(run_id).path
            for run_id in (self.run_ids() if run_ids is None else run_ids)
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


class Quarantine(RunStore):
    """Run store for a job's rejected input, with a ``reason`` column."""

    def add(self, df: DataFrame, run_id: int | None = None) -> None:
        """Write rejected rows as a run. Each task rejects only a few, so rebalance first to avoid small files."""
        super().add(df.hint("rebalance"), run_id)

    def read_lines(self) -> DataFrame:
        """Read all quarantined log lines with their original columns.

        Reloading a file does not add duplicates: each line appears as many times as its maximum count in any one run.
        """
        spark = self.folder.spark
        paths = [self.location(run_id).path for run_id in self.run_ids()]
        if not paths:
            return create_empty_df(
                spark, "file_name string, line string, reason string"
            )
        rejected_df = spark.read.options(
            mergeSchema=True, basePath=self.folder.path
        ).parquet(*paths)
        columns = rejected_df.drop("run_id").columns
        line_counts = (
            rejected_df.groupBy("run_id", *columns)
            .count()
            .groupBy(columns)
            .agg(F.max("count").alias("copies"))
        )
        return line_counts.select(*columns, explode(sequence(lit(1), "copies"))).select(
            columns
        )
