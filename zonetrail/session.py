"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Spark generates a description of every plan for the UI, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and micro-batches rerun the same stages. Cache their generated classes and
    # share them with the cloned session of a streaming query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to ``spark-submit``."""
    conf = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
