"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.ordering import with_running_total


def compute_lower_medians(df: DataFrame, value_col: str, keys: list[str]) -> DataFrame:
    """Compute each group's `n_values` and lower `median`, the value at position ceil(n/2) in ascending order.

    Equal values are pre-aggregated before the shuffle, and no task holds all the values of a group.
    """
    return compute_medians_from_counts(
        value_counts(df, value_col, keys), value_col, keys
    )


def value_counts(df: DataFrame, value_col: str, keys: list[str]) -> DataFrame:
    """Count the rows per group and value as `n_equal`."""
    return df.groupBy(*keys, value_col).agg(F.expr("count(*) AS n_equal"))


def compute_medians_from_counts(
    counts: DataFrame, value_col: str, keys: list[str]
) -> DataFrame:
    """Compute the same result as `compute_lower_medians` from the output of `value_counts`."""
    return (
        with_running_total(counts, "n_equal", "n_up_to", keys=keys, order=[value_col])
        .filter("(group_total + 1) DIV 2 BETWEEN n_up_to - n_equal + 1 AND n_up_to")
        .selectExpr(*keys, "group_total AS n_values", f"{value_col} AS median")
    )
