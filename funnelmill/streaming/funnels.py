"""Daily funnels updated incrementally from the stream, no matter how late events arrive.

Any session may change at any time, so the minimal summary that the funnel rule needs is kept in keyed state (see
``memory``). Each batch evaluates only the sessions it updates, before and after the update, and applies the delta to
the previously published counts. This retracts a step conversion or moves a session to another date where needed. The
cost of a batch does not grow with the number of sessions already seen.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    explode,
    least,
    lit,
    nullif,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from funnelmill.functions.steps import (
    DEFAULT_WINDOW_MINUTES,
    Steps,
    split_step_pieces,
    step_list,
)
from funnelmill.functions.times import epoch_to_date
from funnelmill.operators.event_depths import (
    may_match_step,
    compute_sequence_depths_from_events,
    compute_timed_depths_from_events,
    get_step_split_points,
)
from funnelmill.operators.funnels import step_column_names
from funnelmill.operators.parsing import events_of_lines
from funnelmill.scaling.lookups import look_up
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.files import TemporaryFolder
from funnelmill.sources.runs import RunStore
from funnelmill.sources.scratch import materialize
from funnelmill.streaming.batches import CompactedBatchStore
from funnelmill.streaming.landing import StreamingJobFolder
from funnelmill.streaming.memory import (
    AGGREGATE_SCHEMA,
    merge_tallies,
    update_low_cardinality_aggregates,
    update_session_aggregates,
)


class StreamingFunnel(ABC):
    """Base class for funnels that publish counts per session start date after every batch."""

    def __init__(self, steps: Steps):
        self.steps = step_list(steps)
        self._counts = ["total_events", *step_column_names(len(self.steps))]

    @abstractmethod
    def _matters(self) -> Column:
        """Return a predicate for events that can affect funnel depth.

        All other events share one aggregate, which preserves the session start time.
        """

    @abstractmethod
    def _slot(self) -> Column:
        """Return a numeric grouping key. Events with the same token and slot share an aggregate."""

    @abstractmethod
    def _recall(self, events: DataFrame) -> DataFrame:
        """Update state and return the previous and new aggregates of each session in the batch."""

    @abstractmethod
    def _telling_copies(self) -> int:
        """Return the maximum number of events per aggregate that can affect the result."""

    @abstractmethod
    def _depths(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``depth`` and ``first_s`` for each group."""

    def start(
        self, lines: DataFrame, target: StreamingJobFolder
    ) -> list[StreamingQuery]:
        """Start or resume publishing funnel counts from a stream of lines to ``target``."""
        is_relevant = self._matters()
        token = when(is_relevant, col("event")).otherwise("")
        slot = when(is_relevant, self._slot()).otherwise(0)
        updates_df = self._recall(
            events_of_lines(lines).withColumns(
                {"event": token, "slot": slot.cast("bigint")}
            )
        )
        return [
            target.on_change(
                updates_df,
                lambda batch_df, batch_id: self._publish(batch_df, batch_id, target),
            )
        ]

    def read(self, target: StreamingJobFolder) -> DataFrame:
        """Read the counts as of the latest committed batch."""
        count_store = RunStore(target.table)
        latest_id = count_store.latest()
        schema = ", ".join(
            ["event_dt date", *(f"{name} bigint" for name in self._counts)]
        )
        return count_store.read_added(schema, [] if latest_id is None else [latest_id])

    def _publish(
        self, batch_df: DataFrame, batch_id: int, target: StreamingJobFolder
    ) -> None:
        """Apply a batch's deltas and publish the new counts. A replayed batch is evaluated only to update state."""
        count_store = RunStore(target.table)
        with TemporaryFolder(target.folder) as staging:
            batch_df = materialize(batch_df, staging)
            if not count_store.has(batch_id):
                sum_exprs = [F.sum(name).alias(name) for name in self._counts]
                deltas = self._changes(
                    _sync_spilled_aggregates(batch_df, batch_id, target)
                )
                counts = (
                    self.read(target).union(deltas).groupBy("event_dt").agg(*sum_exprs)
                )
                count_store.add(counts.where(col("total_events") > 0), batch_id)

    def _changes(self, aggregates: DataFrame) -> DataFrame:
        """Return count deltas that retract each updated session's previous result and add its current one."""
        repeated_last_s = array_repeat(
            "last_s", (least("rows", lit(self._telling_copies())) - 1).cast("int")
        )
        events = (
            aggregates.withColumn(
                "sign", explode(when(col("is_new"), lit([1])).otherwise(lit([-1, 1])))
            )
            .withColumn(
                "epoch_s", explode(array_append(repeated_last_s, col("first_s")))
            )
            .select(
                *SESSION_KEYS,
                "sign",
                "epoch_s",
                nullif("event", lit("")).alias("event"),
            )
        )
        delta_exprs = [
            when(col("depth") >= k, col("sign")).otherwise(0)
            for k in range(len(self._counts))
        ]
        return self._depths(events, [*SESSION_KEYS, "sign"]).select(
            epoch_to_date(col("first_s")), *delta_exprs
        )


def _sync_spilled_aggregates(
    batch_df: DataFrame, batch_id: int, target: StreamingJobFolder
) -> DataFrame:
    """Write aggregates spilled from state, and union the batch with those spilled earlier for the same sessions."""
    spill_store = CompactedBatchStore(
        target.folder / "spilled", AGGREGATE_SCHEMA, merge_tallies
    )
    spilled_df = batch_df.where("is_spilled").drop("is_new", "is_spilled")
    aggregates = batch_df.drop("is_spilled")
    if spilled_df.count():
        spill_store.batches.add(spilled_df, batch_id)
        sessions = spilled_df.select(*SESSION_KEYS).distinct()
        previous_df = look_up(
            spill_store.read(before=batch_id),
            sessions,
            SESSION_KEYS,
            spread_by=["slot"],
            how="left_semi",
        )
        aggregates = aggregates.unionByName(
            previous_df.withColumn("is_new", lit(False))
        )
    spill_store.snapshot_if_due(batch_id)
    return aggregates


class StreamingTimedFunnel(StreamingFunnel):
    """Timed funnel. Session state needs only the start time and the latest time of each step."""

    def __init__(self, steps: Steps, window_minutes: int = DEFAULT_WINDOW_MINUTES):
        super().__init__(steps)
        self.window_minutes = window_minutes

    def _matters(self) -> Column:
        return col("event").isin(self.steps)

    def _slot(self) -> Column:
        return lit(0)

    def _recall(self, events: DataFrame) -> DataFrame:
        return update_low_cardinality_aggregates(events)

    def _telling_copies(self) -> int:
        return 2

    def _depths(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        session_start = F.min("epoch_s").alias("first_s")
        return compute_timed_depths_from_events(
            events, self.steps, self.window_minutes, keys, further=[session_start]
        )


class StreamingSequenceFunnel(StreamingFunnel):
    """Sequence funnel. Session state needs the start time and the events that may match a step.

    All events are needed if a step contains the wildcard ``_``, which can match the comma between two tokens.
    """

    def _matters(self) -> Column:
        return (
            lit(True)
            if get_step_split_points(self.steps)
            else may_match_step(self.steps)
        )

    def _slot(self) -> Column:
        return col("epoch_s")

    def _recall(self, events: DataFrame) -> DataFrame:
        return update_session_aggregates(events)

    def _telling_copies(self) -> int:
        return len(split_step_pieces(self.steps)) + len(
            get_step_split_points(self.steps)
        )

    def _depths(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        return compute_sequence_depths_from_events(
            events, self.steps, keys, first_s=(F.min, col("epoch_s"))
        )
