"""Processing status, metrics and validation results for each received file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import REQUIRED_FIELDS
from rateio.functions.money import combined_totals, parse_amount
from rateio.operators.mapping import MISSING_COLUMNS_MESSAGE, find_valid_headers
from rateio.operators.reports import Reports
from rateio.operators.summaries import (
    NO_RECORDS_MESSAGE,
    NO_ROWS_MESSAGE,
    compute_report_metrics,
)
from rateio.plans.partitioning import skew_join
from rateio.sources.workbooks import Sheets


def with_file_status(
    files: DataFrame, validation_results: DataFrame, post_totals: DataFrame
) -> DataFrame:
    """Add `status` and `detail` to decoded files, along with the record count and total amount from `post_totals`."""
    reports = validation_results.join(
        post_totals.groupBy("report_id").agg(*combined_totals()), "report_id", "left"
    )
    status_sql = """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                     WHEN is_accepted IS NOT TRUE THEN 'bad_layout'
                     WHEN n_records IS NULL THEN 'no_records'
                     ELSE 'ok' END"""
    detail_sql = f"CASE WHEN is_accepted IS NULL THEN '{NO_ROWS_MESSAGE}' WHEN n_records IS NULL THEN '{NO_RECORDS_MESSAGE}' END"
    return (
        files.join(reports.withColumnRenamed("report_id", "file_id"), "file_id", "left")
        .withColumns(
            {
                "status": F.expr(status_sql),
                "detail": F.expr(f"coalesce(detail, reason, {detail_sql})"),
                "n_records": F.expr("coalesce(n_records, 0)"),
                "total_amount": F.expr("coalesce(total_amount, 0)"),
            }
        )
        .drop("problem", "is_accepted", "reason")
    )


def compute_file_metrics(
    files: DataFrame, reports: Reports, assigned_totals: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return one row per decoded file with its status, summary metrics, mapping size and footer metadata."""
    count_columns = ["n_contracts", "n_unmapped", "n_unmapped_posts"]
    metadata = reports.metadata()
    return (
        with_file_status(files, reports.verdicts(), assigned_totals)
        .withColumn("report_id", F.col("file_id"))
        .join(
            compute_report_metrics(assigned_totals, metadata, lookup).select(
                "report_id", *count_columns
            ),
            "report_id",
            "left",
        )
        .join(metadata, "report_id", "left")
        .fillna(0, count_columns)
        .withColumn("mapping_size", lookup.selectExpr("count(*)").scalar())
        .select(
            "file_id",
            "file_name",
            "status",
            "n_records",
            "total_amount",
            *count_columns,
            "mapping_size",
            "period_text",
            "map_code",
        )
    )


def find_cell_type_mismatches(flagged_cells: DataFrame, reports: Reports) -> DataFrame:
    """Return the flagged cells in an employee's name, tax ID, post or amount column, with the amount paid for the row.

    Rows classified as blank are included, since an error value or placeholder can make an employee row appear blank.
    """
    field_positions_sql = ", ".join(
        f"'{field}', {field}_idx" for field in REQUIRED_FIELDS
    )
    rows = (
        reports.classified()
        .filter("kind IN ('record', 'blank')")
        .select(
            F.col("report_id").alias("file_id"),
            "row_no",
            *(f"{field}_idx" for field in REQUIRED_FIELDS),
            F.expr("kind = 'record' AS is_record"),
            "amount_cell",
        )
    )
    return (
        flagged_cells.join(rows, ["file_id", "row_no"])
        .selectExpr(
            "*",
            f"stack({len(REQUIRED_FIELDS)}, {field_positions_sql}) AS (field, field_place)",
        )
        .filter("place = field_place")
        .withColumn(
            "amount", parse_amount(F.when(F.col("is_record"), F.col("amount_cell")))
        )
        .select(
            "file_id", "row_no", "field", "kind", "cell_text", "is_record", "amount"
        )
    )


def get_export_status_by_file(files: DataFrame, report_status: DataFrame) -> DataFrame:
    """Return the export status of each report file, using 'unreadable' for files that could not be decoded."""
    return (
        files.selectExpr(
            "file_id AS report_id", "file_name", "problem", "detail AS cause"
        )
        .join(report_status, "report_id")
        .selectExpr(
            "report_id AS file_id",
            "file_name",
            "IF(problem IS NULL, status, 'unreadable') AS status",
            "n_records",
            "n_withheld",
            "withheld_amount",
            "coalesce(cause, detail) AS detail",
        )
    )


def with_duplicate_of(files: DataFrame) -> DataFrame:
    """Add `duplicate_of`, the ID of the earliest received file with the same digest, or null for that file itself."""
    earliest_files = files.groupBy("digest").agg(
        F.expr("min(struct(received_at, file_id)).file_id AS duplicate_of")
    )
    return skew_join(files, earliest_files, ["digest"]).withColumn(
        "duplicate_of", F.nullif("duplicate_of", "file_id")
    )


def find_invalid_mappings(sheets: Sheets) -> DataFrame:
    """Return invalid mapping workbooks with their `problem`: 'unreadable', 'no_sheet' or 'missing_columns'."""
    valid_headers = find_valid_headers(sheets.rows_as("mapping_id")).withColumnRenamed(
        "mapping_id", "file_id"
    )
    return sheets.files.join(valid_headers, "file_id", "left_anti").selectExpr(
        "file_id",
        "file_name",
        "coalesce(problem, 'missing_columns') AS problem",
        f"coalesce(detail, '{MISSING_COLUMNS_MESSAGE}') AS detail",
    )
