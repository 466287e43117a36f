"""Build a Spark session with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from fleetdeed.sources.bucketed import FEW_KEYS

RECOMMENDED_SPARK_CONF = {
    # AQE splits skewed join partitions and picks join strategies from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Longer IN lists are pushed down only as a min/max range, which skips no pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(FEW_KEYS),
    # A merge has more codegen stages than the default cache holds, and streaming jobs rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fleetdeed")
    builder = builder.config(map={**RECOMMENDED_SPARK_CONF, **(options or {})})
    return (builder.master(master) if master else builder).getOrCreate()
