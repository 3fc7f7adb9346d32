"""Summary metrics that a clerk reviews before a report is exported.

All are derived from `compute_post_totals`. Pre-aggregating by post before applying the mapping leaves one row to
match per report and post spelling, regardless of how many employees share the post.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import MAX_SHEET_RECORDS, UNMAPPED
from rateio.functions.money import combined_totals, format_brl, money_sum, record_totals
from rateio.plans.ordering import with_row_number
from rateio.plans.partitioning import skew_join

NO_ROWS_MESSAGE = "the sheet has no rows"
NO_RECORDS_MESSAGE = "no employee lines between the header and the footer"


def compute_post_totals(records: DataFrame) -> DataFrame:
    """Aggregate `n_records` and `total_amount` by report and post spelling."""
    return records.groupBy("report_id", "post").agg(*record_totals())


def with_contracts(records: DataFrame, assigned_totals: DataFrame) -> DataFrame:
    """Join the `contract` assigned to each post total back onto its source records."""
    contracts = assigned_totals.select("report_id", "post", "contract")
    return skew_join(records, contracts, ["report_id", "post"]).select(
        *records.columns, "contract"
    )


def compute_contract_totals(assigned_totals: DataFrame) -> DataFrame:
    """Aggregate `n_records` and `total_amount` by report and contract."""
    return assigned_totals.groupBy("report_id", "contract").agg(*combined_totals())


def build_contract_summary(contract_totals: DataFrame) -> DataFrame:
    """Number contract totals in code-point order within each report and format the amounts for display.

    The window has one row per contract, so its size depends on the mapping rather than the length of the report.
    """
    return contract_totals.select(
        "report_id",
        "contract",
        F.expr(
            "row_number() OVER (PARTITION BY report_id ORDER BY contract) AS sort_no"
        ),
        "n_records",
        "total_amount",
        format_brl("total_amount").alias("total_text"),
    )


def filter_unmapped(df: DataFrame) -> DataFrame:
    """Return the records or totals that are not mapped to a contract."""
    return df.filter(f"contract = '{UNMAPPED}'")


def list_posts(post_totals: DataFrame) -> DataFrame:
    """Number post totals for display, in code-point order within each report. Scales to any number of spellings."""
    return with_row_number(
        post_totals, "sort_no", keys=["report_id"], order=["post"]
    ).selectExpr(
        "report_id",
        "post",
        "CAST(sort_no AS INT) AS sort_no",
        "n_records",
        "total_amount",
    )


def compute_report_metrics(
    assigned_totals: DataFrame, metadata: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute the record count, total amount, contract count and unmapped counts for each report with records."""
    return (
        assigned_totals.groupBy("report_id")
        .agg(
            *combined_totals(),
            F.expr(
                f"count(DISTINCT IF(contract = '{UNMAPPED}', NULL, contract)) AS n_contracts"
            ),
            F.expr(f"sum(IF(contract = '{UNMAPPED}', n_records, 0)) AS n_unmapped"),
            F.expr(f"count_if(contract = '{UNMAPPED}') AS n_unmapped_posts"),
        )
        .withColumn("mapping_size", lookup.selectExpr("count(*)").scalar())
        .join(metadata.select("report_id", "period_text"), "report_id", "left")
    )


def report_status(
    layout_verdicts: DataFrame,
    contract_totals: DataFrame,
    settings: DataFrame,
    max_sheet_records: int = MAX_SHEET_RECORDS,
) -> DataFrame:
    """Compute each report's export status, any failure reason, and the count and amount excluded from its export.

    `settings` has one row per expected report, with its `include_unmapped` flag. An expected report with no sheet
    rows gets the status 'bad_layout'.
    """
    report_stats = contract_totals.groupBy("report_id").agg(
        F.expr("sum(n_records) AS n_records"),
        F.expr(f"max(IF(contract = '{UNMAPPED}', 0, n_records)) AS largest_mapped"),
        F.expr(f"sum(IF(contract = '{UNMAPPED}', n_records, 0)) AS n_unmapped"),
        money_sum(f"IF(contract = '{UNMAPPED}', total_amount, 0)", "unmapped_amount"),
    )
    status_sql = f"""CASE WHEN is_accepted IS NOT TRUE THEN 'bad_layout'
                      WHEN n_records = 0 THEN 'no_records'
                      WHEN n_withheld = n_records THEN 'nothing_to_export'
                      WHEN greatest(largest_mapped, n_unmapped - n_withheld) > {max_sheet_records} THEN 'too_large'
                      ELSE 'ok' END"""
    detail_sql = f"""CASE status WHEN 'bad_layout' THEN coalesce(reason, '{NO_ROWS_MESSAGE}')
                             WHEN 'no_records' THEN '{NO_RECORDS_MESSAGE}'
                             WHEN 'nothing_to_export' THEN 'no post has a contract, and unmapped records are left out'
                             WHEN 'too_large' THEN 'a contract has more than the {max_sheet_records} records a sheet holds'
                 END AS detail"""
    return (
        layout_verdicts.join(report_stats, "report_id", "left")
        .join(settings.select("report_id", "include_unmapped"), "report_id", "full")
        .withColumns(
            {
                "n_records": F.expr("coalesce(n_records, 0)"),
                "n_withheld": F.expr(
                    "IF(include_unmapped IS FALSE, coalesce(n_unmapped, 0), 0)"
                ),
                "withheld_amount": F.expr(
                    "IF(include_unmapped IS FALSE, coalesce(unmapped_amount, 0), 0)"
                ),
            }
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "report_id",
            "status",
            "n_records",
            "n_withheld",
            "withheld_amount",
            detail_sql,
        )
    )
