"""Repartitioning and join helpers that maintain parallelism and mitigate skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAN_OUT_BYTES = 64 << 10


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan by `keys` if it would use at most half of the cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` to `lookup`, allowing for heavily skewed join keys in `df`.

    Spark broadcasts `lookup` if its measured size allows, and otherwise splits skewed partitions at runtime. However,
    it skips the split when `lookup` is already partitioned by the join keys or a downstream step could reuse that
    partitioning. Adding a key's hash as an extra join key prevents both cases without changing the result.
    """
    key_hash = F.expr(f"hash(string({keys[0]}))")
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to `df`, so that both sides of the join are shuffled and neither is broadcast.

    Spark estimates a stored table by its compressed size, and similar strings decompress to many times that.
    """
    return df.hint("merge")


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` before a step with a high per-row cost, such as opening a file or emitting many rows.

    Adaptive execution would coalesce such small rows into a few tasks. This uses at least one partition per core, and
    more for larger inputs, up to `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    target_partitions = min(
        estimated_bytes // _FAN_OUT_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *keys
    )
