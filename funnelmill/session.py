"""Local-mode Spark session setup. On a cluster, pass in the session provided by spark-submit."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small inputs should still use every core, and local folders are faster to list without a Spark job.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Reduce query planning and compilation overhead, which takes up much of a short job's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def get_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, with ``settings`` overriding the defaults."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("funnelmill")
    return builder.config(
        map={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()
