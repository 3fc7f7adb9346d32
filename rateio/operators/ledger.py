"""Build the ledger from the records of the latest non-empty upload for each branch and benefit month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.operators.uploads import BRANCH_MONTH_KEY, filter_uploads_with_records
from rateio.plans.partitioning import skew_join


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload's `uploaded_at` and `report_id` per branch and benefit month. Supports streaming."""
    return (
        uploads.groupBy(*BRANCH_MONTH_KEY)
        .agg(F.expr("max(struct(uploaded_at, report_id)) AS last"))
        .select(*BRANCH_MONTH_KEY, "last.*")
    )


def build_ledger(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Filter `lines` (records or their totals) to the latest non-empty uploads, and add the branch and month.

    Scans `lines` twice.
    """
    return skew_join(
        lines,
        get_latest_uploads(filter_uploads_with_records(uploads, lines)).drop(
            "uploaded_at"
        ),
        ["report_id"],
    )


def with_benefit_year(ledger: DataFrame) -> DataFrame:
    """Add `benefit_year`, derived from `benefit_month`."""
    return ledger.withColumn("benefit_year", F.year("benefit_month"))


def with_latest_month(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `latest_month`, the latest benefit month in the whole ledger, or null if the ledger is empty."""
    return df.withColumn(
        "latest_month", ledger.selectExpr("max(benefit_month)").scalar()
    )
