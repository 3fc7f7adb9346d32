"""Spend analytics over the ledger."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.operators import audits, sketches, spend


def contract_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's monthly spend, its change and the year-to-date total."""
    return spend.compute_monthly_trend(Inputs(spark, data_dir).ledger_totals())


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and headcount by month, contract and branch, with all subtotals."""
    return spend.spend_rollup(Inputs(spark, data_dir).ledger("tax_id", "amount"))


def contract_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each year's spend to one row per contract and one column per month, for client billing."""
    return spend.pivot_spend_by_month(Inputs(spark, data_dir).ledger_totals())


def top_posts_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three posts by spend for each contract and year."""
    return spend.get_top_posts(
        Inputs(spark, data_dir).ledger("post_key", "tax_id", "amount")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate benefit amount quantiles for each contract and year."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).ledger("amount"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts within each contract and month, such as those with a misplaced decimal separator."""
    return audits.find_amount_outliers(
        Inputs(spark, data_dir).ledger("row_no", "tax_id", "amount")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% random sample of payments for auditing, stratified by contract and month."""
    return audits.audit_sample(
        Inputs(spark, data_dir).ledger("row_no", "tax_id", "amount")
    )
