"""A Spark session tuned for these jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even if nothing reads it.
    "spark.sql.ui.explainMode": "simple",
    # Plans repeat across tables and batches, and their generated classes exceed the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has column statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows down planning wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "evenkeel",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
