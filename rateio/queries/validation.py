"""Report validation: reconciliation of cleaned amounts and data quality checks on payment records."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.operators import duplicates, quality, reconciliation
from rateio.queries import output_folder
from rateio.sinks.tables import publish


def reconcile_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stated subtotal with the sum of the cleaned rows above it."""
    return reconciliation.reconcile_subtotals(
        Inputs(spark, data_dir).reports.classified()
    )


def reconcile_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's stated grand total with the sum of its records, to detect lost or extra amounts."""
    return reconciliation.reconcile_grand_totals(
        Inputs(spark, data_dir).reports.classified()
    )


def section_post_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose post is blank or differs from their section's, with the contract the section implies."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_section_mismatches(
        *inputs.with_lookup(lambda: inputs.reports.classified())
    )


def rows_lost_after_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments dropped because a page title or name was misclassified as the start of the footer."""
    return reconciliation.find_payments_after_footer(
        Inputs(spark, data_dir).reports.classified()
    )


def record_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count records by report and failed check. Writes the `records` table with `clean` and `quarantine` partitions."""
    checked_records = quality.with_faults(Inputs(spark, data_dir).reports.record_rows())
    classified_records = checked_records.selectExpr(
        "*", "IF(size(faults) = 0, 'clean', 'quarantine') AS pile"
    )
    return quality.count_faults(
        publish(
            classified_records,
            f"{output_folder(spark, output)}/records",
            partition_by="pile",
        )
    )


def invalid_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs that a benefit-card provider would reject, with the affected amounts."""
    return quality.find_invalid_tax_ids(Inputs(spark, data_dir).reports.records())


def tax_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs that appear under multiple names."""
    return quality.find_name_conflicts(Inputs(spark, data_dir).reports.records())


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with identical records, which would cause duplicate payments."""
    return duplicates.find_identical_reports(Inputs(spark, data_dir).reports.records())


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report pairs with nearly identical employees and amounts, regardless of branch or month."""
    return duplicates.find_similar_report_pairs(
        Inputs(spark, data_dir).reports.records()
    )
