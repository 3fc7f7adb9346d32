"""Scalability tests for query plans. Broadcast joins are disabled where they would mask cluster behavior."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rateio.operators.duplicates import find_similar_report_pairs
from rateio.operators.outline import BLOCK_ROWS
from rateio.operators.reports import Reports
from rateio.plans.partitioning import skew_join
from rateio.queries import spend, summaries, validation
from tests.helpers import HEADER, final_plan

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_large_report_is_parsed_across_partitions(spark, with_settings):
    with_settings(CLUSTER_LIKE_CONF)
    cells = F.when(F.col("id") == 0, F.lit(HEADER)).otherwise(
        F.lit(["X", "1", "Doca", "L", "1"])
    )
    sheet_rows_df = spark.range(12 * BLOCK_ROWS).select(
        F.expr("id DIV 1000000000 AS report_id"),
        F.col("id").alias("row_no"),
        cells.alias("cells"),
    )
    assert get_max_partition_share(Reports.from_rows(sheet_rows_df).records()) < 0.3


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, with_settings
):
    with_settings(CLUSTER_LIKE_CONF)
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    max_values_df = skewed_df.groupBy("key").agg(F.max("value").alias("largest"))
    counts_df = (
        skew_join(skewed_df, max_values_df, ["key"])
        .groupBy("key")
        .agg(F.expr("count_if(value < largest) AS n"))
    )
    assert "skew=true" in final_plan(counts_df.where("n > 0"))


def test_skew_join_matches_keys_of_different_integer_types(spark):
    assert (
        skew_join(
            spark.range(5), spark.range(3).selectExpr("CAST(id AS INT) AS id"), ["id"]
        ).count()
        == 3
    )


def test_pairs_from_large_duplicate_group_are_spread_across_partitions(spark):
    records_df = spark.range(1500).select(
        F.col("id").alias("report_id"),
        F.lit("1").alias("tax_id"),
        F.lit(Decimal(1)).alias("amount"),
    )
    pairs_df = find_similar_report_pairs(records_df)
    assert pairs_df.count() == 1500 * 1499 // 2
    assert get_max_partition_share(pairs_df) < 0.6


def test_payments_common_to_all_reports_generate_no_candidate_pairs(spark):
    # A pairwise check of these 50,000 reports would take over a billion comparisons.
    records_df = spark.range(500_000).selectExpr(
        "id DIV 10 AS report_id",
        "string(IF(id % 10 < 8, id % 10, id + 10)) AS tax_id",
        "CAST(1 AS DECIMAL(24, 6)) AS amount",
    )
    assert find_similar_report_pairs(records_df).count() == 0


def test_filter_on_assigned_records_is_pushed_down_to_scan(
    spark, awkward_tables, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(
        summaries.assign_contracts(spark, awkward_tables).where("report_id = 5")
    )
    (scan,) = (line for line in plan.splitlines() if "report_rows.parquet" in line)
    assert "EqualTo(report_id,5)" in scan.partition("PushedFilters")[2]
    assert "translate" not in plan


def test_summary_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, awkward_tables
):
    plan = final_plan(summaries.contract_summary(spark, awkward_tables))
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


@pytest.mark.parametrize(
    "query", [spend.top_posts_per_contract, validation.tax_id_name_conflicts]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, awkward_tables, query):
    plan = final_plan(query(spark, awkward_tables))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
