"""The legacy rollup layout: ``<run number>/event_dt=<day>/``.

Spark's partition discovery fails across multiple runs, since a bare number is not a valid partition folder name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from funnelmill.functions.times import parse_day
from funnelmill.schema import TEXT_ROLLUP_SCHEMA
from funnelmill.sources.dated import DATE_PARTITION_PREFIX, date_writer
from funnelmill.sources.files import Location, TemporaryFolder
from funnelmill.sources.runs import RUN_FOLDER_PREFIX, run_id_of


def list_legacy_runs(folder: Location) -> dict[int, Location]:
    """Return the run folders keyed by run id."""
    return {
        int(run.name): run
        for run in folder.children()
        if run.name.removeprefix("-").isdecimal()
    }


def read_legacy_runs(runs: Sequence[Location]) -> DataFrame:
    """Read run folders in one scan, with ``run_id`` and ``event_dt`` parsed from the folder names."""
    reader = (
        runs[0]
        .spark.read.schema(TEXT_ROLLUP_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    run_name, partition_name = (
        substring_index(substring_index("_metadata.file_path", "/", -depth), "/", 1)
        for depth in (3, 2)
    )
    return reader.parquet(*(folder.path for folder in runs)).withColumns(
        {
            "run_id": run_name.cast("bigint"),
            "event_dt": parse_day(
                substring_index(partition_name, DATE_PARTITION_PREFIX, -1)
            ),
        }
    )


def write_legacy_runs(rollups_df: DataFrame, folder: Location) -> None:
    """Write rollups in the legacy layout. ``rollups_df`` must have a ``run_id`` column."""
    with TemporaryFolder(folder) as staging:
        date_writer(rollups_df, above=["run_id"]).parquet((staging / "rows").path)
        for run in (staging / "rows").children(RUN_FOLDER_PREFIX):
            run.move_to(folder / str(run_id_of(run)))
