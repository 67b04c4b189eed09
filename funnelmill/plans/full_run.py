"""Resumable nightly batch pipeline: fact load, both rollups, both funnels and reconciliation."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from funnelmill.functions.steps import Steps, step_list
from funnelmill.functions.times import DateRange
from funnelmill.operators.parsing import extract_fact_events, to_fact_rows
from funnelmill.operators.reconciliation import control_totals
from funnelmill.plans.loads import OUT_OF_RANGE, screened_events
from funnelmill.plans.reports import (
    SEQUENCE_FUNNEL,
    TIMED_FUNNEL,
    Report,
    report_sequence_funnel,
    report_timed_funnel,
)
from funnelmill.schema import FACT_SCHEMA
from funnelmill.sources.changeovers import list_pending_changeovers
from funnelmill.sources.dated import (
    DATE_PARTITION_PREFIX,
    date_partition_name,
    replace_dates,
    create_small_df,
)
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.logs import Patterns, list_log_file_versions, read_log_lines
from funnelmill.sources.runs import RunStore
from funnelmill.sources.scratch import materialize

STAGES = ("fact", "plain_rollup", "timed_rollup", SEQUENCE_FUNNEL, TIMED_FUNNEL)


class ReconciliationError(RuntimeError):
    """Raised when the fact table and a run's rollups do not contain the same sessions and events."""


@dataclass(frozen=True)
class FullRun:
    """A batch run over the log files that match ``patterns``. All outputs are stored under ``run_id``.

    The fact load overwrites every date partition that the files have events for. With ``only_dates``, events outside
    the range are quarantined so that late-arriving data cannot overwrite an old partition, and the rollups contain
    the complete sessions that start within the range. The reports cover all sessions in the rollups.

    A run that resumes after its fact load reads events from the fact table, unless the log files or the loaded
    partitions have changed since.
    """

    root: DataRoot
    patterns: Patterns
    run_id: int
    steps: Steps
    only_dates: DateRange | None = None

    @property
    def _loaded_dates(self) -> RunStore:
        """The dates written by each run. These track the fact stage, as the fact table is not versioned by run."""
        return self.root.reports("fact_dates")

    @property
    def _receipt(self) -> Location:
        """A manifest file with the fact load's ``_fingerprint``, followed by the date partitions it wrote."""
        return self._loaded_dates.location(self.run_id) / "_receipt"

    @property
    def _unloaded(self) -> RunStore:
        return self.root.quarantine("full_run_dates")

    @property
    def _dates(self) -> DateRange:
        return self.only_dates or DateRange(date.min, date.max)

    def completed(self) -> list[str]:
        """Return the stages whose output is complete."""
        root = self.root
        outputs = (
            self._loaded_dates,
            root.plain,
            root.timed,
            *map(root.reports, (SEQUENCE_FUNNEL, TIMED_FUNNEL)),
        )
        return [
            stage for stage, store in zip(STAGES, outputs) if store.has(self.run_id)
        ]

    def advance(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages through ``stop_after`` and return their names. Logs are read at most once."""
        root, run_id = self.root, self.run_id
        funnel_args = (root, date.min, date.max, step_list(self.steps), run_id)
        completed_stages = self.completed()
        pending_stages = [
            stage
            for stage in STAGES[: STAGES.index(stop_after) + 1]
            if stage not in completed_stages
        ]
        with ExitStack() as stack:

            @cache
            def read_events() -> DataFrame:
                if (
                    "fact" in completed_stages
                    and (stored_events := self._stored_events()) is not None
                ):
                    return stored_events
                lines = read_log_lines(root.folder, self.patterns)
                quarantine = root.quarantine("full_run")
                return stack.enter_context(screened_events(lines, quarantine, run_id))

            stage_runners: dict[str, Callable[[], object]] = {
                "fact": lambda: self._load_fact(
                    list_log_file_versions(root.folder, self.patterns), read_events()
                ),
                "plain_rollup": lambda: root.plain.write_events(
                    run_id, read_events(), self.only_dates
                ),
                "timed_rollup": lambda: root.timed.write_events(
                    run_id, read_events(), self.only_dates
                ),
                SEQUENCE_FUNNEL: lambda: report_sequence_funnel(
                    *funnel_args, report_id=run_id
                ),
                TIMED_FUNNEL: lambda: report_timed_funnel(
                    *funnel_args, report_id=run_id
                ),
            }
            for stage in pending_stages:
                stage_runners[stage]()
        return pending_stages

    def _load_fact(self, log_versions: Sequence[tuple], events: DataFrame) -> None:
        """Overwrite the fact table's date partitions with ``events`` and record the load.

        ``log_versions`` must be listed before ``events`` is read, so that a file arriving in between is detected.
        """
        is_in_range = (
            self.only_dates.covers(col("event_dt")) if self.only_dates else lit(True)
        )
        fact = to_fact_rows(events).where(is_in_range)
        out_of_range_df = to_fact_rows(events).where(~is_in_range)
        # Rows quarantined by an earlier attempt are kept, and may come from different log files.
        is_first_attempt = not self._unloaded.has(self.run_id)
        self._unloaded.add(
            out_of_range_df.withColumn("reason", lit(OUT_OF_RANGE)), self.run_id
        )
        replace_dates(fact, self.root.fact)
        days = fact.select("event_dt").distinct().collect()
        self._loaded_dates.add(
            create_small_df(self.root.spark, days, "event_dt date").coalesce(1),
            self.run_id,
        )
        if is_first_attempt or not self.only_dates:
            partitions = [f"{DATE_PARTITION_PREFIX}{day}" for (day,) in days]
            self._receipt.write_text(
                "\n".join([self._fingerprint(log_versions, partitions), *partitions])
            )

    def _fingerprint(
        self, log_versions: Sequence[tuple], partitions: Sequence[str]
    ) -> str:
        """Hash the log file versions, the date range and the file names in each partition.

        Every write generates new file names, so the names show whether a partition has changed since the load.
        """
        files = {
            partition: [file.name for file in (self.root.fact / partition).children()]
            for partition in partitions
        }
        return sha256(repr((log_versions, self.only_dates, files)).encode()).hexdigest()

    def _stored_events(self) -> DataFrame | None:
        """Return the events stored by the fact load, or None if they may no longer match the log files."""
        if not self._receipt.exists() or list_pending_changeovers(self.root.fact):
            return None
        fingerprint, *partitions = self._receipt.read_text().split("\n")
        if fingerprint != self._fingerprint(
            list_log_file_versions(self.root.folder, self.patterns), partitions
        ):
            return None
        fact = self.root.read_fact().where(date_partition_name().isin(partitions))
        if self.only_dates:
            fact = fact.unionByName(
                self._unloaded.read_added(FACT_SCHEMA, [self.run_id])
            )
        return extract_fact_events(fact)

    def finish(self) -> Report:
        """Run any pending stages, reconcile the outputs and store their control totals per date."""
        self.advance()
        totals = materialize(self._control_totals())
        mismatch_count = totals.agg(F.sum("disagreeing")).first()[0]
        if mismatch_count:
            raise ReconciliationError(
                f"run {self.run_id}: fact table and rollups differ in {mismatch_count} sessions"
            )
        reports = self.root.reports("control_totals")
        totals = totals.drop("disagreeing")
        reports.add(totals, self.run_id)
        return Report(
            reports.location(self.run_id),
            reports.read_added(totals.schema, [self.run_id]),
        )

    def _control_totals(self) -> DataFrame:
        root, run_id = self.root, self.run_id
        loaded_dates = broadcast(
            self._loaded_dates.read_added("event_dt date", [run_id])
        )
        fact = root.read_fact().join(loaded_dates, "event_dt", "left_semi")
        out_of_range_df = self._unloaded.read_added(FACT_SCHEMA, [run_id])
        rollup_stores = (root.plain, root.timed)
        return control_totals(
            fact,
            out_of_range_df,
            *(store.pieces(run_id) for store in rollup_stores),
            self.steps,
            self._dates,
        )
