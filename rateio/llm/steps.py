"""Helpers that keep a multi-step job's peak disk usage close to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rateio import storage
from rateio.plans.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize `step(*args)` as a scratch table, then clean up its intermediate tables and shuffle files."""
    spark = next(arg.sparkSession for arg in args if isinstance(arg, DataFrame))
    path = scratch_path(spark, step.__name__.strip("_"))
    with scratch_scope(spark), short_lived_shuffles(spark):
        result = step(*args)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(storage.escape_glob(path))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
