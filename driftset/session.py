"""Spark session setup with the recommended configuration. The jobs also run on any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Capturing the Python call site of every column costs more than planning a wide table does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session, or create one on the cluster passed to ``spark-submit``."""
    if active := SparkSession.getActiveSession():
        return active
    spark = (
        SparkSession.builder.appName("driftset")
        .config(map=RECOMMENDED_CONF)
        .getOrCreate()
    )
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
