"""Append-only tables that store each micro-batch exactly once, as its own run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelmill.settings import MAX_UNCOMPACTED_BATCHES
from funnelmill.sources.files import Location
from funnelmill.sources.runs import RunStore


def store_batch(run_store: RunStore, rows: DataFrame, batch_id: int) -> None:
    """Write a stateful stream's micro-batch idempotently. A replayed batch is evaluated only to update state."""
    if run_store.has(batch_id):
        rows.write.save(format="noop", mode="append")
    else:
        run_store.add(rows, batch_id)


class CompactedBatchStore:
    """Store for micro-batches that ``compact_fn`` can merge into a smaller, equivalent set of rows.

    All rows written so far are periodically compacted into a snapshot, so a reader needs only one snapshot
    and the few batches after it, regardless of how long the job has run.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        compact_fn: Callable[[DataFrame], DataFrame],
    ):
        self.batches = RunStore(folder / "batches")
        self._snapshots = RunStore(folder / "snapshots")
        self._schema = schema
        self._fold = compact_fn

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``. The result is only partially compacted."""
        snapshot_id = self._snapshots.latest(before)
        uncompacted_df = self.batches.read_added(
            self._schema, self.batches.run_ids(snapshot_id, before)
        )
        return (
            uncompacted_df
            if snapshot_id is None
            else uncompacted_df.union(
                self._snapshots.read_added(self._schema, [snapshot_id])
            )
        )

    def snapshot_if_due(self, batch_id: int) -> None:
        """Write a snapshot every ``MAX_UNCOMPACTED_BATCHES`` batches. Call this after the batch is stored."""
        if (batch_id + 1) % MAX_UNCOMPACTED_BATCHES.of(self.batches.folder.spark) == 0:
            self._snapshots.add(self._fold(self.read(before=batch_id + 1)), batch_id)
