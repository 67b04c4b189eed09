"""A session rollup that is updated incrementally from the stream, with no limit on event lateness.

Each micro-batch writes only its own additions to each session, as a typed run, without reading existing data. These
*layers* are stored in ``since=<first batch>/run_id=<last batch>/``. Layers are merged on read, so each session appears
once, under the date of its earliest event. Once enough layers of the same size accumulate, they are compacted into one.
Both write amplification and the number of layers per read therefore grow logarithmically with the number of batches.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.times import DateRange
from funnelmill.operators.parsing import events_of_lines
from funnelmill.operators.pieces import (
    extract_rollup_events,
    upsert_sessions,
    reassemble_sessions,
)
from funnelmill.operators.rollups import TYPED
from funnelmill.scaling.frames import union_all
from funnelmill.schema import EVENT_COLUMNS
from funnelmill.settings import MAX_UNCOMPACTED_BATCHES
from funnelmill.sources.dated import create_empty_df
from funnelmill.sources.files import Location
from funnelmill.sources.rollup_runs import RollupRuns, read_run
from funnelmill.sources.runs import RUN_FOLDER_PREFIX, run_id_of
from funnelmill.streaming.landing import StreamingJobFolder

_SINCE_PREFIX = "since="


class StreamingRollup:
    """The session rollup stored in the ``table`` folder of a streaming job."""

    def __init__(self, table: Location):
        self._table = table

    def exists(self) -> bool:
        """Return whether a batch or a compaction has completed."""
        return self._since(0).latest() is not None

    def pieces(self, dates: DateRange | None = None) -> DataFrame:
        """Return the typed rollup pieces as of the last complete batch. Dates are pruned only after compaction."""
        return self._merged(self._layers(), dates)

    def read(self) -> DataFrame:
        """Return the typed rollup with one row per session."""
        return reassemble_sessions(self.pieces(), TYPED)

    def upsert(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a batch of events into their sessions, unless that batch has already been applied."""
        if not self._since(batch_id).has(batch_id):
            # The rollup scans the events several times. Persist them to avoid re-reading and re-parsing the lines.
            events.persist(StorageLevel.DISK_ONLY)
            try:
                self._since(batch_id).write_events(batch_id, events)
            finally:
                events.unpersist()
        num_batches = 1
        merge_factor = max(MAX_UNCOMPACTED_BATCHES.of(self._table.spark), 2)
        while (batch_id + 1) % (num_batches * merge_factor) == 0:
            num_batches *= merge_factor
        self.compact(first_batch=batch_id + 1 - num_batches)

    def compact(self, first_batch: int = 0) -> None:
        """Merge the layers from ``first_batch`` onward (all layers by default) into one."""
        layers = self._layers(first_batch)
        last_batch = run_id_of(layers[-1]) if layers else first_batch - 1
        if not self._since(first_batch).has(last_batch):
            self._since(first_batch).write(last_batch, self._merged(layers))

    def superseded(self) -> list[Location]:
        """Return the layers superseded by compaction, which a retention job can delete."""
        active_layers = self._layers()
        all_runs = [
            run
            for since in self._table.children(_SINCE_PREFIX)
            for run in since.children(RUN_FOLDER_PREFIX)
        ]
        return [run for run in all_runs if run not in active_layers]

    def _since(self, first_batch: int) -> RollupRuns:
        return RollupRuns(self._table / f"{_SINCE_PREFIX}{first_batch}", TYPED)

    def _layers(self, first_batch: int = 0) -> list[Location]:
        """Return the minimal set of layers covering every batch from ``first_batch`` onward, oldest first."""
        layers = []
        while (
            last_batch := self._since(first_batch).latest()
        ) is not None and last_batch >= first_batch:
            layers.append(self._since(first_batch).location(last_batch))
            first_batch = last_batch + 1
        return layers

    def _merged(
        self, layers: list[Location], dates: DateRange | None = None
    ) -> DataFrame:
        """Merge newer layers into the oldest one, which is the largest, rebuilding only the sessions they update."""
        if len(layers) < 2:
            return (
                read_run(layers[0], TYPED.schema, dates)
                if layers
                else create_empty_df(self._table.spark, TYPED.schema)
            )
        base_df, *delta_dfs = (read_run(layer, TYPED.schema) for layer in layers)
        merged_df = upsert_sessions(
            base_df,
            extract_rollup_events(union_all(delta_dfs)),
            TYPED,
            with_status=False,
        )
        return merged_df.where(dates.covers(col("event_dt"))) if dates else merged_df


def start_session_rollup(
    lines: DataFrame, target: StreamingJobFolder
) -> list[StreamingQuery]:
    """Start a query that upserts each micro-batch into the ``StreamingRollup`` in the target's table."""
    events = events_of_lines(lines).select(*EVENT_COLUMNS)
    return [
        target.writer(events).foreachBatch(StreamingRollup(target.table).upsert).start()
    ]
