"""Recommended Spark session settings. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins to per-group statistics rely on AQE to handle skew, even when an aggregation follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column costs more than many of the small jobs here.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study repeats the same stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session_builder(name: str = "sparkcurves") -> SparkSession.Builder:
    """Return a builder with the recommended settings.

    The master and shared directory are left to the cluster configuration.
    """
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)
