"""CSV funnel reports: the session count followed by one count per step, with nulls written as empty fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_prepend, col

from funnelmill.sources.files import Location


def write_funnel_csv(
    funnel_df: DataFrame, folder: Location, header: bool = False
) -> DataFrame:
    """Write funnel counts to a new folder and read them back."""
    funnel_df.write.csv(folder.path, header=header)
    return folder.spark.read.csv(folder.path, schema=funnel_df.schema, header=header)


def write_request_csvs(results_df: DataFrame, folder: Location) -> None:
    """Write a single-line report per request, partitioned by ``request_id``. The field count varies by request."""
    counts = array_prepend("passed", col("total_events")).cast("array<string>")
    lines_df = results_df.select(
        "request_id", array_join(counts, ",", null_replacement="").alias("line")
    )
    lines_df.repartition("request_id").write.partitionBy("request_id").csv(
        folder.path, sep="\t"
    )
