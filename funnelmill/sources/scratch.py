"""Working storage in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from funnelmill.sources.files import Location, TemporaryFolder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelmill-"))
    return sc.getCheckpointDir()


def temporary_work_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a context manager for an empty temporary folder accessible to all executors."""
    return TemporaryFolder(Location(spark, _get_checkpoint_dir(spark)), "funnelmill")


def create_work_folder(spark: SparkSession) -> Location:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    return temporary_work_folder(spark).until_exit()


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    This avoids recomputation, truncates the lineage and protects against executor loss.
    """
    table = (folder or create_work_folder(rows.sparkSession)) / "rows"
    rows.write.parquet(table.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)
