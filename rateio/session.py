"""Spark session configuration for rateio jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide key skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Text cleaning is CPU-intensive, so even small inputs and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs share most of their generated code; the default cache of 100 classes would force repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rateio", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
