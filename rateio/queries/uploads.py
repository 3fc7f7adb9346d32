"""Upload log queries: benefit months, missing reports, resubmissions and layout changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.jobs.inputs import Inputs
from rateio.jobs.ledger import StoredLedger
from rateio.operators import uploads
from rateio.queries import output_folder


def benefit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's benefit month and its labels."""
    return uploads.describe_months(Inputs(spark, data_dir).uploads)


def check_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report was filed under its stated month, and compute its submission delay."""
    inputs = Inputs(spark, data_dir)
    return uploads.check_periods(inputs.reports.metadata(), inputs.uploads)


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which a branch has no usable report."""
    inputs = Inputs(spark, data_dir)
    return uploads.find_missing_months(inputs.uploads, inputs.reports.record_rows())


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: uploads in which a branch's export moved or dropped columns."""
    inputs = Inputs(spark, data_dir)
    return uploads.layout_changes(inputs.reports.layouts(), inputs.uploads)


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose payment changed when a branch resubmitted a report."""
    inputs = Inputs(spark, data_dir)
    return uploads.resubmission_changes(
        inputs.stored_records("tax_id", "amount"), inputs.uploads
    )


def monthly_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the upload log into the `ledger` table and return it. A resubmitted report replaces the earlier one.

    The log is split into two batches by hash rather than time, so a correction can arrive before or after the original.
    """
    inputs = Inputs(spark, data_dir)
    assigned_records = inputs.stored_assigned_records()
    ledger = StoredLedger(spark, output_folder(spark, output))
    upload_log = inputs.table("report_uploads")
    in_first_batch = F.expr("xxhash64(report_id) < 0")
    for batch in (
        upload_log.filter(in_first_batch),
        upload_log.filter(~in_first_batch),
    ):
        ledger.load(batch, assigned_records)
    return ledger.read()
