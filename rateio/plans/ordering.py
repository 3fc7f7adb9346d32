"""Ordered window calculations for groups that may be too large for one task.

A plain window sends a whole group to a single task. Here each group is split into ordered partitions and the window
runs within each one. A second window, over one summary row per partition, carries the result across the boundaries.

Where a function is given `piece`, it names the partition column, which must be non-null and non-decreasing in sort
order, and the input is scanned twice. Otherwise the partitions come from a range shuffle. Keys must be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rateio.plans.scratch import materialize

type Order = Sequence[Column | str]

_RANGE_COLUMN = "_range"


def with_previous_value(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    keys: list[str],
    order: list[str],
    piece: str | None = None,
) -> DataFrame:
    """Add `output_col`, the last non-null `value_col` among the preceding rows of the same group."""
    if piece is None:
        df = _materialize_range_partitions(df, keys, order)
        piece = _RANGE_COLUMN
    boundary_values = (
        df.groupBy(*keys, piece)
        .agg(
            F.expr(
                f"max_by({value_col}, ({', '.join(order)})) FILTER (WHERE {value_col} IS NOT NULL) AS _last"
            )
        )
        .withColumn(
            "_carried",
            F.last("_last", ignorenulls=True).over(
                _preceding_rows_window(keys, [piece])
            ),
        )
        .filter("_carried IS NOT NULL")
    )
    previous_in_partition = F.last(value_col, ignorenulls=True).over(
        _preceding_rows_window([*keys, piece], order)
    )
    return (
        df.join(boundary_values, [*keys, piece], "left")
        .withColumn(output_col, F.ifnull(previous_in_partition, "_carried"))
        .drop(_RANGE_COLUMN, "_last", "_carried")
    )


def with_running_total(
    df: DataFrame,
    value_col: Column | str,
    output_col: str,
    *,
    keys: list[str],
    order: Order,
) -> DataFrame:
    """Add `output_col`, the group's running sum of `value_col` including the current row, and its `group_total`."""
    partitioned = _materialize_range_partitions(df, keys, order)
    running_window = (
        Window.partitionBy(*keys, _RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            compute_partition_offsets(
                partitioned, value_col, keys=keys, piece=_RANGE_COLUMN
            ),
            [*keys, _RANGE_COLUMN],
        )
        .withColumn(
            output_col,
            F.sum(value_col).over(running_window) + F.expr("coalesce(offset, 0)"),
        )
        .drop(_RANGE_COLUMN, "offset")
    )


def with_row_number(
    df: DataFrame, output_col: str, *, keys: list[str], order: Order
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group.

    Rows get sequential IDs as each range partition is materialized, which avoids a row-level window and its shuffle.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed = sorted_df.withColumns(
        {
            _RANGE_COLUMN: F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
    )
    partitioned = materialize(indexed, "ranges")
    preceding_count = F.ifnull(
        F.sum(F.count("*")).over(_preceding_rows_window(keys, [_RANGE_COLUMN])),
        F.lit(0),
    )
    offsets = partitioned.groupBy(*keys, _RANGE_COLUMN).agg(
        (preceding_count + 1 - F.min("_serial")).alias("_shift")
    )
    return (
        partitioned.join(materialize(offsets, "shifts"), [*keys, _RANGE_COLUMN])
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop(_RANGE_COLUMN, "_serial", "_shift")
    )


def compute_partition_offsets(
    df: DataFrame, value_col: Column | str, *, keys: list[str], piece: str
) -> DataFrame:
    """Compute `offset` and `group_total` for each partition of a group.

    `offset` is the sum of `value_col` over the preceding partitions, or null for the first.
    """
    return df.groupBy(*keys, piece).agg(
        F.sum(F.sum(value_col))
        .over(_preceding_rows_window(keys, [piece]))
        .alias("offset"),
        F.sum(F.sum(value_col)).over(Window.partitionBy(*keys)).alias("group_total"),
    )


def _materialize_range_partitions(
    df: DataFrame, keys: list[str], order: Order
) -> DataFrame:
    """Range-partition `df` and materialize it with partition IDs, so that both windows see the same boundaries."""
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        ),
        "ranges",
    )


def _preceding_rows_window(keys: list[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
