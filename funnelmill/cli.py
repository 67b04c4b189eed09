"""Command-line interface with one subcommand per job, each operating under a data root."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelmill.functions.steps import DEFAULT_WINDOW_MINUTES, step_list
from funnelmill.functions.times import DateRange, real_day
from funnelmill.plans import fact_upkeep, loads, reports, retention, rollup_upkeep
from funnelmill.plans.full_run import FullRun, ReconciliationError
from funnelmill.sources.changeovers import RowCountError
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from funnelmill.sources.logs import read_log_lines
from funnelmill.streaming.events import start_fact_ingest
from funnelmill.streaming.funnels import (
    StreamingFunnel,
    StreamingSequenceFunnel,
    StreamingTimedFunnel,
)
from funnelmill.streaming.landing import StreamingJobFolder, stream_log_files
from funnelmill.streaming.replay import StreamingJob, await_all
from funnelmill.streaming.rollup import StreamingRollup, start_session_rollup

Arguments = argparse.Namespace
Command = Callable[[DataRoot, Arguments], object]

# Errors with self-explanatory messages, reported without a traceback.
_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    loads.BadLineError,
    RowCountError,
    ReconciliationError,
)


def _make_argument_type(validator: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``validator`` so that argparse displays its error message for an invalid value."""

    def parse_argument(text: str) -> object:
        try:
            return validator(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


_DAY = _make_argument_type(real_day)
_STEPS = _make_argument_type(step_list)
_OPTIONS = {
    "patterns": {
        "nargs": "+",
        "help": "log files below the data root, such as 'logs/2024-03-*/*.gz'",
    },
    "pattern": {"help": "the log files to watch below the data root, such as 'logs/*'"},
    "name": {
        "help": "the job's folder below streams/; repeat it to continue where the job stopped"
    },
    "folder": {"help": "the folder to read"},
    "new_run_id": {"type": int, "help": "the run to write; repeat it to resume"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of quarantining it",
    },
    "--only-dates": {
        "nargs": 2,
        "type": _DAY,
        "metavar": ("FIRST", "LAST"),
        "help": "load no other dates",
    },
    "--run-id": {
        "type": int,
        "help": "the run to write (default: the time) or to read (default: the latest)",
    },
    "--rollup": {
        "metavar": "FOLDER",
        "help": "the rollup to read below the data root, such as rollups/typed",
    },
    "--first-kept": {
        "required": True,
        "type": _DAY,
        "help": "the earliest date that stays, yyyy-MM-dd",
    },
    "--retire-to": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where to move the files for you to delete",
    },
    "--start-date": {
        "required": True,
        "type": _DAY,
        "help": "first session date, yyyy-MM-dd",
    },
    "--end-date": {
        "required": True,
        "type": _DAY,
        "help": "last session date, included",
    },
    "--steps": {
        "required": True,
        "type": _STEPS,
        "help": "the steps in order, separated by commas",
    },
    "--window-minutes": {
        "type": int,
        "default": DEFAULT_WINDOW_MINUTES,
        "help": "time allowed per hop",
    },
    "--header": {"action": "store_true", "help": "write column names into the CSV"},
    "--plain": {
        "action": "store_true",
        "help": "the runs are plain rollups, not timed ones",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes' or so",
    },
}


def _parse_date_filter(args: Arguments) -> DateRange | None:
    return DateRange(*args.only_dates) if args.only_dates else None


def _build_report_options(root: DataRoot, args: Arguments) -> dict[str, object]:
    options = {
        name: getattr(args, name)
        for name in ("start_date", "end_date", "steps", "run_id", "header")
    }
    return options | {"rollup": root.folder / args.rollup if args.rollup else None}


def _save_job_report(
    root: DataRoot, report_type: str, report_df: DataFrame
) -> reports.Report:
    """Save a job's report as a new run, since it may be too long to print."""
    runs = root.reports(report_type)
    run_id = runs.new_run_id()
    runs.add(report_df, run_id)
    return reports.Report(runs.location(run_id), report_df)


def _load_fact(root: DataRoot, args: Arguments) -> None:
    """Load log files into the fact table, overwriting the dates they cover."""
    loads.load_fact(root, args.patterns, args.strict, _parse_date_filter(args))


def _run_plain_rollup(root: DataRoot, args: Arguments) -> int:
    """Aggregate log files into a new rollup run for sequence funnels."""
    return loads.load_plain_rollup(root, args.patterns, args.run_id, args.strict)


def _run_timed_rollup(root: DataRoot, args: Arguments) -> int:
    """Aggregate log files into a new rollup run for timed funnels."""
    return loads.load_timed_rollup(root, args.patterns, args.run_id, args.strict)


def _run_sequence_funnel(root: DataRoot, args: Arguments) -> reports.Report:
    """Count the sessions that complete the steps in order."""
    return reports.report_sequence_funnel(root, **_build_report_options(root, args))


def _run_timed_funnel(root: DataRoot, args: Arguments) -> reports.Report:
    """Count the sessions that complete each step within the time window after the previous step."""
    return reports.report_timed_funnel(
        root, **_build_report_options(root, args), window_minutes=args.window_minutes
    )


def _run_sequence_requests(root: DataRoot, args: Arguments) -> reports.Report:
    """Evaluate a Parquet table of sequence funnel requests."""
    return reports.report_sequence_requests(root, root.spark.read.parquet(args.folder))


def _run_timed_requests(root: DataRoot, args: Arguments) -> reports.Report:
    """Evaluate a Parquet table of timed funnel requests."""
    return reports.report_timed_requests(root, root.spark.read.parquet(args.folder))


def _run_full_pipeline(root: DataRoot, args: Arguments) -> reports.Report:
    """Run or resume the fact load, both rollups and both funnels, and store the control totals."""
    return FullRun(
        root, args.patterns, args.new_run_id, args.steps, _parse_date_filter(args)
    ).finish()


def _merge_fact(root: DataRoot, args: Arguments) -> None:
    """Insert events that are not already in the fact table."""
    fact_upkeep.merge_into_fact(root, read_log_lines(root.folder, args.patterns))


def _compact_fact(root: DataRoot, _: Arguments) -> reports.Report:
    """Compact the fact table's small files."""
    return _save_job_report(root, "compaction", fact_upkeep.compact_fact(root))


def _replay_quarantine(root: DataRoot, _: Arguments) -> DataFrame:
    """Replay quarantined lines into the fact table if their only defect is the timestamp format."""
    return fact_upkeep.replay_quarantine(root).groupBy("status").count()


def _expire_fact(root: DataRoot, args: Arguments) -> None:
    """Expire old dates from the fact table, retaining their daily token counts."""
    retention.expire_dates(root, args.first_kept, Location(root.spark, args.retire_to))


def _erase_users(root: DataRoot, args: Arguments) -> reports.Report:
    """Remove the users listed in a Parquet table of erasure requests from the fact table and all rollup runs."""
    requests = root.spark.read.parquet(args.folder)
    return _save_job_report(
        root,
        "erasure",
        retention.erase_users(root, requests, Location(root.spark, args.retire_to)),
    )


def _upsert_rollup(root: DataRoot, args: Arguments) -> None:
    """Write a new timed rollup run by merging the previous run with new log files."""
    rollup_upkeep.upsert_timed_rollup(
        root, read_log_lines(root.folder, args.patterns), args.new_run_id
    )


def _backfill_rollup(root: DataRoot, args: Arguments) -> int:
    """Rebuild all sessions from the fact table as a typed run."""
    return rollup_upkeep.backfill_typed_rollup(root, run_id=args.run_id)


def _import_legacy(root: DataRoot, args: Arguments) -> None:
    """Migrate rollups from folders named by bare run numbers."""
    migrate = (
        rollup_upkeep.import_legacy_plain_runs
        if args.plain
        else rollup_upkeep.import_legacy_runs
    )
    migrate(root, Location(root.spark, args.folder))


def _run_stream(
    root: DataRoot, args: Arguments, job: StreamingJob
) -> StreamingJobFolder:
    target = StreamingJobFolder(root.folder / "streams" / args.name, args.every)
    await_all(job(stream_log_files(root.folder, args.pattern), target))
    return target


def _stream_fact(root: DataRoot, args: Arguments) -> str:
    """Append log files to a fact table as they land."""
    return _run_stream(root, args, start_fact_ingest).table.path


def _stream_rollup(root: DataRoot, args: Arguments) -> str:
    """Update a session rollup as log files land."""
    return _run_stream(root, args, start_session_rollup).table.path


def _compact_rollup(root: DataRoot, args: Arguments) -> None:
    """Compact the layers of a streaming rollup so that reports scan only the requested dates."""
    rollup = StreamingRollup(
        StreamingJobFolder(root.folder / "streams" / args.name).table
    )
    if not rollup.exists():
        raise FileNotFoundError(f"no live rollup named {args.name}")
    rollup.compact()


def _run_live_report(
    root: DataRoot, args: Arguments, funnel: StreamingFunnel
) -> reports.Report:
    target = _run_stream(root, args, funnel.start)
    return reports.Report(target.table, funnel.read(target))


def _stream_sequence_funnel(root: DataRoot, args: Arguments) -> reports.Report:
    """Update a daily sequence funnel as log files land."""
    return _run_live_report(root, args, StreamingSequenceFunnel(args.steps))


def _stream_timed_funnel(root: DataRoot, args: Arguments) -> reports.Report:
    """Update a daily timed funnel as log files land."""
    return _run_live_report(
        root, args, StreamingTimedFunnel(args.steps, args.window_minutes)
    )


_FUNNEL_OPTIONS = (
    "--start-date",
    "--end-date",
    "--steps",
    "--rollup",
    "--run-id",
    "--header",
)
_STREAM_OPTIONS = ("name", "pattern", "--every")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "load-fact": (_load_fact, ("patterns", "--strict", "--only-dates")),
    "rollup-plain": (_run_plain_rollup, ("patterns", "--strict", "--run-id")),
    "rollup-timed": (_run_timed_rollup, ("patterns", "--strict", "--run-id")),
    "sequence-funnel": (_run_sequence_funnel, _FUNNEL_OPTIONS),
    "timed-funnel": (_run_timed_funnel, (*_FUNNEL_OPTIONS, "--window-minutes")),
    "sequence-requests": (_run_sequence_requests, ("folder",)),
    "timed-requests": (_run_timed_requests, ("folder",)),
    "full-run": (
        _run_full_pipeline,
        ("new_run_id", "patterns", "--steps", "--only-dates"),
    ),
    "merge-fact": (_merge_fact, ("patterns",)),
    "compact-fact": (_compact_fact, ()),
    "replay-quarantine": (_replay_quarantine, ()),
    "expire-fact": (_expire_fact, ("--first-kept", "--retire-to")),
    "erase-users": (_erase_users, ("folder", "--retire-to")),
    "upsert-rollup": (_upsert_rollup, ("new_run_id", "patterns")),
    "backfill-rollup": (_backfill_rollup, ("--run-id",)),
    "import-legacy": (_import_legacy, ("folder", "--plain")),
    "stream-fact": (_stream_fact, _STREAM_OPTIONS),
    "stream-rollup": (_stream_rollup, _STREAM_OPTIONS),
    "compact-rollup": (_compact_rollup, ("name",)),
    "stream-sequence-funnel": (_stream_sequence_funnel, (*_STREAM_OPTIONS, "--steps")),
    "stream-timed-funnel": (
        _stream_timed_funnel,
        (*_STREAM_OPTIONS, "--steps", "--window-minutes"),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelmill", description="Clickstream loads, rollups and funnels."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data-root", required=True, help="the folder of the logs and all outputs"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result: a run id, an output path, or a report's path and first rows."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("funnelmill").getOrCreate()
    try:
        result = args.command(DataRoot(spark, args.data_root), args)
    except _USER_ERRORS as error:
        sys.exit(f"funnelmill: {error}")
    if isinstance(result, reports.Report):
        print(result.folder.path)
        result = result.rows
    if isinstance(result, DataFrame):
        result.orderBy(*result.columns[:2]).show(1000, truncate=False)
    elif result is not None:
        print(result)
