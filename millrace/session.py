"""Spark session setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Clean up unreferenced checkpoints so that long-running jobs do not fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small queries. These settings cache their generated code and avoid a class lookup RPC per query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
