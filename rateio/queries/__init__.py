"""Job entry points. Each takes a Spark session and a folder of input tables, and returns a DataFrame.

Queries that write data also accept an `output` folder. By default they write to scratch storage, which lasts for the
lifetime of the Spark application.
"""

from pyspark.sql import SparkSession

from rateio.plans.scratch import scratch_path


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a query's output folder, defaulting to a new scratch path."""
    return output or scratch_path(spark, "output")
