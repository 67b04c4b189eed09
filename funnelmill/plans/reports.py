"""Compute funnel reports from stored rollup runs and write each as CSV to a new report folder."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES, Steps, step_list
from funnelmill.functions.times import DateRange
from funnelmill.operators.funnels import count_funnel
from funnelmill.operators.parsing import filter_rejected
from funnelmill.operators.pieces import (
    compute_sequence_depths_from_pieces,
    compute_timed_depths_from_pieces,
)
from funnelmill.operators.requests import (
    answer_sequence_requests,
    answer_timed_requests,
    explode_results_by_step,
    validate_requests,
)
from funnelmill.scaling.frames import run_concurrently
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.reports import write_funnel_csv, write_request_csvs
from funnelmill.sources.rollup_runs import RollupRuns, read_run
from funnelmill.sources.runs import RUN_FOLDER_PREFIX, RunStore
from funnelmill.sources.scratch import materialize
from funnelmill.streaming.rollup import StreamingRollup

SEQUENCE_FUNNEL = "sequence_funnel"
TIMED_FUNNEL = "timed_funnel"


@dataclass(frozen=True)
class Report:
    """The output folder and result rows of a report."""

    folder: Location
    rows: DataFrame


def _publish(
    funnel: DataFrame, report_store: RunStore, report_id: int | None, header: bool
) -> Report:
    with report_store.writing(report_id) as folder:
        return Report(folder, write_funnel_csv(funnel, folder, header))


def _read_session_pieces(
    default_runs: RollupRuns,
    rollup: Location | None,
    run_id: int | None,
    dates: DateRange,
) -> DataFrame:
    """Read session pieces from a folder of runs, a single run folder or a streaming rollup table."""
    if rollup is None or rollup.children(RUN_FOLDER_PREFIX):
        return replace(default_runs, folder=rollup or default_runs.folder).pieces(
            run_id, dates
        )
    if run_id is None and rollup.is_complete():
        return read_run(rollup, default_runs.form.schema, dates)
    if run_id is None and StreamingRollup(rollup).exists():
        return StreamingRollup(rollup).pieces(dates)
    raise FileNotFoundError(
        f"no complete {'rollup' if run_id is None else f'run {run_id}'} in {rollup.path}"
    )


def report_sequence_funnel(
    root: DataRoot,
    start_date: str | date,
    end_date: str | date,
    steps: Steps,
    run_id: int | None = None,
    *,
    rollup: Location | None = None,
    report_id: int | None = None,
    header: bool = False,
) -> Report:
    """Write a sequence funnel report for sessions starting in the date range, using the latest or a specified run.

    ``rollup`` is a plain or typed rollup to read instead of the root's plain runs. It can be a folder of runs, a single
    run or a streaming rollup table.
    """
    dates = DateRange.parse(start_date, end_date)
    steps = step_list(steps)
    depths = compute_sequence_depths_from_pieces(
        _read_session_pieces(root.plain, rollup, run_id, dates), steps
    )
    return _publish(
        count_funnel(depths, len(steps)),
        root.reports(SEQUENCE_FUNNEL),
        report_id,
        header,
    )


def report_timed_funnel(
    root: DataRoot,
    start_date: str | date,
    end_date: str | date,
    steps: Steps,
    run_id: int | None = None,
    *,
    rollup: Location | None = None,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    report_id: int | None = None,
    header: bool = False,
) -> Report:
    """Write a timed funnel report for sessions starting in the date range, using the latest or a specified run.

    ``rollup`` is a timed or typed rollup to read instead of the root's timed runs, as in ``report_sequence_funnel``.
    """
    dates = DateRange.parse(start_date, end_date)
    steps = step_list(steps)
    depths = compute_timed_depths_from_pieces(
        _read_session_pieces(root.timed, rollup, run_id, dates), steps, window_minutes
    )
    return _publish(
        count_funnel(depths, len(steps)), root.reports(TIMED_FUNNEL), report_id, header
    )


def _write_request_report(
    root: DataRoot,
    report_type: str,
    compute_results: Callable[[DataFrame, DataFrame, int | None], DataFrame],
    requests: DataFrame,
    rollups: DataFrame | RollupRuns,
) -> Report:
    rollups, latest_run_id = (
        (rollups.all_pieces(), rollups.latest())
        if isinstance(rollups, RollupRuns)
        else (rollups, None)
    )
    report_store = root.reports(report_type)
    report_id = report_store.new_run_id()
    quarantine_rejected = partial(
        root.quarantine(report_type).add,
        filter_rejected(validate_requests(requests)),
        report_id,
    )
    _, results = run_concurrently(
        [
            quarantine_rejected,
            lambda: materialize(compute_results(requests, rollups, latest_run_id)),
        ]
    )
    with report_store.writing(report_id) as folder:
        write_request_csvs(results, folder)
    return Report(folder, explode_results_by_step(results))


def report_sequence_requests(
    root: DataRoot, requests: DataFrame, rollups: DataFrame | None = None
) -> Report:
    """Write a CSV for each valid request and quarantine invalid ones. ``rollups`` defaults to all plain runs."""
    rollups = root.plain if rollups is None else rollups
    return _write_request_report(
        root, "sequence_requests", answer_sequence_requests, requests, rollups
    )


def report_timed_requests(
    root: DataRoot, requests: DataFrame, rollups: DataFrame | None = None
) -> Report:
    """Write a CSV for each valid request and quarantine invalid ones. ``rollups`` defaults to all timed runs."""
    rollups = root.timed if rollups is None else rollups
    return _write_request_report(
        root, "timed_requests", answer_timed_requests, requests, rollups
    )
