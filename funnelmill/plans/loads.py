"""Load log files into the fact table and into new rollup runs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from funnelmill.functions.times import DateRange, epoch_to_date
from funnelmill.operators.parsing import (
    filter_accepted,
    parse_lines,
    filter_rejected,
    to_fact_rows,
)
from funnelmill.schema import EVENT_COLUMNS, EVENT_DEDUP_KEYS
from funnelmill.sources.dated import replace_dates
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.logs import Patterns, read_log_lines
from funnelmill.sources.rollup_runs import RollupRuns
from funnelmill.sources.runs import Quarantine
from funnelmill.sources.scratch import materialize, temporary_work_folder

OUT_OF_RANGE = "out_of_range"


class BadLineError(ValueError):
    """Raised when a load in strict mode encounters an invalid line."""

    def __init__(self, file_name: str, reason: str):
        super().__init__(f"{reason} in {file_name}; nothing was loaded")
        self.file_name = file_name
        self.reason = reason


@contextmanager
def screened_events(
    lines: DataFrame,
    quarantine: Quarantine,
    run_id: int | None = None,
    strict: bool = False,
    dates: DateRange | None = None,
    columns: Sequence[str] = (*EVENT_DEDUP_KEYS, "epoch_s"),
) -> Iterator[DataFrame]:
    """Quarantine lines that are invalid or outside ``dates``, then yield the selected ``columns`` of the valid events.

    Lines are parsed once and materialized to shared storage for the duration of the ``with`` block. If ``strict`` is
    set, a rejected line raises ``BadLineError`` instead of being quarantined.
    """
    reason = col("reason")
    parsed = parse_lines(lines, strict)
    if dates:
        out_of_range_reason = when(
            ~dates.covers(epoch_to_date(col("epoch_s"))), OUT_OF_RANGE
        )
        parsed = parsed.withColumn("reason", coalesce(reason, out_of_range_reason))
    rejected_line_struct = when(reason.isNotNull(), struct(*lines.columns)).alias(
        "refused"
    )
    with temporary_work_folder(lines.sparkSession) as staging:
        parsed = materialize(
            parsed.select(*columns, "reason", rejected_line_struct), staging
        )
        rejected = filter_rejected(parsed).select("refused.*", "reason")
        if not strict:
            quarantine.add(rejected, run_id)
        elif first_error := rejected.agg(F.min(struct("file_name", "reason"))).first()[
            0
        ]:
            raise BadLineError(*first_error)
        yield filter_accepted(parsed).drop("refused")


def load_fact_lines(
    root: DataRoot,
    lines: DataFrame,
    strict: bool = False,
    dates: DateRange | None = None,
) -> None:
    """Overwrite each date partition of the fact table that has events in ``lines``.

    If ``dates`` is given, out-of-range lines are rejected so that late-arriving data cannot overwrite an old partition.
    """
    with screened_events(
        lines, root.quarantine("fact"), strict=strict, dates=dates
    ) as events:
        replace_dates(to_fact_rows(events), root.fact)


def load_fact(
    root: DataRoot,
    patterns: Patterns,
    strict: bool = False,
    dates: DateRange | None = None,
) -> None:
    """Run ``load_fact_lines`` on the log files under the data root that match ``patterns``."""
    load_fact_lines(root, read_log_lines(root.folder, patterns), strict, dates)


def _load_rollup(
    root: DataRoot,
    runs: RollupRuns,
    patterns: Patterns,
    run_id: int | None,
    strict: bool,
) -> int:
    lines = read_log_lines(root.folder, patterns)
    run_id = runs.new_run_id(run_id)
    quarantine = root.quarantine(f"rollup_{runs.folder.name}")
    with screened_events(
        lines, quarantine, run_id, strict, columns=EVENT_COLUMNS
    ) as events:
        runs.write_events(run_id, events)
    return run_id


def load_plain_rollup(
    root: DataRoot, patterns: Patterns, run_id: int | None = None, strict: bool = False
) -> int:
    """Aggregate the matching log files into a new rollup run for sequence funnels and return its id."""
    return _load_rollup(root, root.plain, patterns, run_id, strict)


def load_timed_rollup(
    root: DataRoot, patterns: Patterns, run_id: int | None = None, strict: bool = False
) -> int:
    """Aggregate the matching log files into a new sorted rollup run for timed funnels and return its id."""
    return _load_rollup(root, root.timed, patterns, run_id, strict)
