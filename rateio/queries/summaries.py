"""Contract assignments and the summary metrics used to review a report before export."""

from pyspark.sql import DataFrame, SparkSession

from rateio.conventions import UNMAPPED
from rateio.jobs.inputs import Inputs
from rateio.operators import summaries
from rateio.operators.reports import RECORD_COLUMNS
from rateio.queries import output_folder
from rateio.sinks.tables import publish

_IS_MAPPED_EXPR = f"contract != '{UNMAPPED}' AS is_mapped"


def assign_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contract to each record by looking up its post in the current mapping."""
    return (
        Inputs(spark, data_dir)
        .assigned_records()
        .selectExpr(*RECORD_COLUMNS, "contract", _IS_MAPPED_EXPR)
    )


def unmapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee records that cannot be billed because their post has no contract."""
    return summaries.filter_unmapped(Inputs(spark, data_dir).assigned_records()).select(
        *RECORD_COLUMNS
    )


def contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and total amount per report and contract."""
    return summaries.build_contract_summary(
        summaries.compute_contract_totals(Inputs(spark, data_dir).assigned_totals())
    )


def list_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's contracts with their archive order."""
    return contract_summary(spark, data_dir).selectExpr(
        "report_id", "contract", "sort_no", _IS_MAPPED_EXPR
    )


def unmapped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's unmapped posts in their original spelling, so they can be added to the mapping."""
    return summaries.list_posts(
        summaries.filter_unmapped(Inputs(spark, data_dir).assigned_totals())
    )


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's key metrics for records, amounts, contracts and unmapped data."""
    inputs = Inputs(spark, data_dir)
    return summaries.compute_report_metrics(
        inputs.assigned_totals(), inputs.reports.metadata(), inputs.lookup
    )


def report_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each report's export eligibility, rejection reason and exclusions. Writes the `status` table."""
    inputs = Inputs(spark, data_dir)
    totals = summaries.compute_contract_totals(inputs.assigned_totals())
    status = summaries.report_status(inputs.reports.verdicts(), totals, inputs.uploads)
    return publish(status, f"{output_folder(spark, output)}/status")
