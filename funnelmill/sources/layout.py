"""Directory layout of a data root."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.operators.rollups import PLAIN, TIMED, TYPED
from funnelmill.schema import FACT_SCHEMA
from funnelmill.sources.dated import read_by_date
from funnelmill.sources.files import Location
from funnelmill.sources.rollup_runs import RollupRuns
from funnelmill.sources.runs import Quarantine, RunStore


class DataRoot:
    """The root folder for a site's log files and all derived datasets."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a data root is required")
        self.spark = spark
        self.folder = Location(spark, str(path))
        self.fact = self.folder / "fact_events"
        self.plain = RollupRuns(self.folder / "rollups/plain", PLAIN)
        self.timed = RollupRuns(self.folder / "rollups/timed", TIMED, sorted=True)
        self.typed = RollupRuns(self.folder / "rollups/typed", TYPED)
        self.legacy = self.folder / "rollups/legacy"
        self.archive = RunStore(self.folder / "archive/token_counts")

    def read_fact(self) -> DataFrame:
        """Read the fact table, which is empty before the first load."""
        return read_by_date(self.fact, FACT_SCHEMA)

    def reports(self, report_type: str) -> RunStore:
        """Return the run store for a report type, with one numbered folder per report."""
        return RunStore(self.folder / "reports" / report_type)

    def quarantine(self, job_name: str) -> Quarantine:
        """Return the quarantine that holds a job's rejected input, with a ``reason`` column."""
        return Quarantine(self.folder / "quarantine" / job_name)
