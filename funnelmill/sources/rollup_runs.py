"""Session rollups versioned by run and partitioned by date: ``run_id=<number>/event_dt=<day>/``.

Every run has the same layout, and a plain Parquet read returns all sessions and events. Since no value may exceed 2 GB,
event lists are split into pieces with a fixed number of events (see ``operators.pieces``), all in their session's date
partition. Funnels operate directly on the pieces; only the ``read*`` methods reassemble them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    input_file_name,
    length,
    lit,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from funnelmill.functions.times import DateRange
from funnelmill.operators.pieces import with_piece_columns, reassemble_sessions
from funnelmill.operators.rollups import RollupFormat
from funnelmill.scaling.frames import union_all
from funnelmill.schema import SESSION_KEYS
from funnelmill.sources.changeovers import list_pending_changeovers
from funnelmill.sources.dated import (
    DATE_PARTITION_PREFIX,
    to_struct_type,
    date_writer,
    create_empty_df,
)
from funnelmill.sources.files import Location, TemporaryFolder
from funnelmill.sources.runs import RUN_FOLDER_PREFIX, RunStore, run_id_of

# Sort order within each date partition of a sorted run.
SESSION_START_SORT_COLUMNS = ("session_min_ts", "events")
# Spark collects a sample of the range partitioning keys, so use only a prefix of the event list as a key.
_KEY_LENGTH = 256


@dataclass(frozen=True)
class RollupRuns(RunStore):
    """Run store for one rollup format (``form``). A run may have columns beyond the format's schema.

    If ``sorted`` is set, the files in each date partition hold consecutive ranges of ``SESSION_START_SORT_COLUMNS``.
    """

    form: RollupFormat
    sorted: bool = False

    def write_events(
        self,
        run_id: int,
        events: DataFrame,
        dates: DateRange | None = None,
        sample: DataFrame | None = None,
    ) -> None:
        """Roll up events into a new run. If ``dates`` is given, keep only sessions that start in that range, in full.

        Pass a ``sample`` of the events, filtered by ``build_group_sample_filter``, to skip the oversized-session scan.
        """
        pieces = self.form.in_pieces(events, sample)
        self.write(
            run_id, pieces.where(dates.covers(col("event_dt"))) if dates else pieces
        )

    def write(self, run_id: int, rollup: DataFrame, file_rows: int = 0) -> None:
        """Write sessions, whole or in pieces, as a new run. ``file_rows`` caps the rows per file (0 for no limit)."""
        with self.writing(run_id) as run_dir:
            self._writer(rollup).option("maxRecordsPerFile", file_rows).parquet(
                run_dir.path
            )
            if not run_dir.children(DATE_PARTITION_PREFIX):
                # Write an empty file to preserve the schema when the run has no sessions.
                with_piece_columns(rollup).limit(0).write.parquet(
                    run_dir.path, mode="append"
                )

    def write_runs(self, rollups: DataFrame) -> None:
        """Write one new run per value of the ``run_id`` column, in a single job."""
        with TemporaryFolder(self.folder) as staging:
            self._writer(rollups, above=["run_id"]).parquet((staging / "rows").path)
            for staged_dir in (staging / "rows").children(RUN_FOLDER_PREFIX):
                with self.writing(run_id_of(staged_dir)) as run_dir:
                    staged_dir.move_to(run_dir)

    def _writer(self, rollup: DataFrame, above: Sequence[str] = ()) -> DataFrameWriter:
        return (
            sorted_writer(rollup, above)
            if self.sorted
            else date_writer(with_piece_columns(rollup), above=above)
        )

    def pieces(
        self, run_id: int | None = None, dates: DateRange | None = None
    ) -> DataFrame:
        """Read the stored pieces of one run (the latest by default), pruning other runs and dates."""
        if (
            run_id is None
            and self.folder.exists()
            and not self.folder.children(RUN_FOLDER_PREFIX)
        ):
            return create_empty_df(self.folder.spark, self.form.schema)
        resolved_id = self.latest() if run_id is None else run_id
        if resolved_id is None or not self.has(resolved_id):
            raise FileNotFoundError(
                f"no complete run {'at all' if run_id is None else run_id} in {self.folder.path}"
            )
        return read_run(self.location(resolved_id), self.form.schema, dates)

    def all_pieces(self) -> DataFrame:
        """Read the stored pieces of all complete runs, with a ``run_id`` column."""
        schema = f"run_id bigint, {self.form.schema}"
        runs = [self.location(run_id) for run_id in self.run_ids()]
        pending_runs = [run for run in runs if list_pending_changeovers(run)]
        stable_runs = [
            run
            for run in runs
            if run not in pending_runs and run.children(DATE_PARTITION_PREFIX)
        ]
        stable_df = _merged(self.folder, stable_runs, schema)
        pending_dfs = [
            read_run(run, self.form.schema).withColumn("run_id", lit(run_id_of(run)))
            for run in pending_runs
        ]
        return union_all([stable_df, *pending_dfs])

    def read(
        self, run_id: int | None = None, dates: DateRange | None = None
    ) -> DataFrame:
        """Read one run (the latest by default) with one row per session."""
        return reassemble_sessions(self.pieces(run_id, dates), self.form)

    def read_started_between(
        self, start_ts: str, end_ts: str, run_id: int | None = None
    ) -> DataFrame:
        """Read a run's sessions with ``session_min_ts`` in an inclusive range. Sorted runs skip files outside it."""
        return reassemble_sessions(
            self.pieces(run_id).where(col("session_min_ts").between(start_ts, end_ts)),
            self.form,
        )

    def read_all(self) -> DataFrame:
        """Read all complete runs, with one row per session and ``run_id``."""
        return reassemble_sessions(self.all_pieces(), self.form)


def sorted_writer(rollup: DataFrame, above: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer that range-partitions each date by ``SESSION_START_SORT_COLUMNS``.

    Rows with equal sort keys, and pieces of the same session, may be split across files.
    """
    is_splittable = (
        (length("events") < _KEY_LENGTH) | col("events").isNull() | (col("pieces") > 1)
    )
    range_keys = [
        "session_min_ts",
        substring("events", 1, _KEY_LENGTH),
        when(is_splittable, F.hash(*SESSION_KEYS, "piece")),
    ]
    return date_writer(
        with_piece_columns(rollup), SESSION_START_SORT_COLUMNS, above, range_keys
    )


def read_run(
    run_dir: Location, schema: str, dates: DateRange | None = None
) -> DataFrame:
    """Read one run's folder, optionally limited to ``dates``. The ``events`` column keeps its stored type."""

    def prune_partitions(partitions: Sequence[Location]) -> list[Location]:
        return [
            p
            for p in partitions
            if not dates
            or dates.covers_text(p.name.removeprefix(DATE_PARTITION_PREFIX))
        ]

    changes = list_pending_changeovers(run_dir)
    outdated_names = {p.name for change in changes for p in change.outdated()}
    current_partitions = prune_partitions(
        [
            p
            for p in run_dir.children(DATE_PARTITION_PREFIX)
            if p.name not in outdated_names
        ]
    )
    partitions_by_base = {
        change.new: prune_partitions(change.new.children(DATE_PARTITION_PREFIX))
        for change in changes
    } | {run_dir: current_partitions}
    dfs = [
        _merged(base, partitions, schema)
        for base, partitions in partitions_by_base.items()
        if partitions
    ]
    return union_all(dfs or [_merged(run_dir, run_dir.children("part-"), schema)])


def file_sort_key() -> Column:
    """Return a key that sorts the files in a run's date partition by part number, then file counter."""
    file_name = substring_index(input_file_name(), "/", -1)
    return array(
        *(
            regexp_extract(file_name, pattern, 1).cast("int")
            for pattern in (r"^part-(\d+)", r"[.-]c(\d+)\.")
        )
    )


def _merged(base: Location, folders: Sequence[Location], schema: str) -> DataFrame:
    """Read Parquet folders with schema merging. Columns missing from a file are read as null."""
    if not folders:
        return create_empty_df(base.spark, schema)
    reader = base.spark.read.options(mergeSchema=True, basePath=base.path)
    df = reader.parquet(*(folder.path for folder in folders))
    expected_schema = to_struct_type(schema)
    if not set(expected_schema.names) <= set(df.columns):
        raise FileNotFoundError(f"{base.path} holds no rollup")
    typed_columns = [
        (
            col(field.name)
            if field.name == "events"
            else col(field.name).cast(field.dataType)
        )
        for field in expected_schema
    ]
    return df.select(
        *typed_columns,
        *(column for column in df.columns if column not in expected_schema.names),
    )
