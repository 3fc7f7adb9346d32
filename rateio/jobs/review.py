"""Jobs for manual review of report workbooks before export. They write tables only, not archives."""

from pyspark.sql import DataFrame

from rateio.jobs.intake import load_lookup_from_workbook
from rateio.jobs.split import publish_summaries
from rateio.operators.files import (
    with_file_status,
    find_cell_type_mismatches,
    compute_file_metrics,
)
from rateio.operators.mapping import assign_contracts_to_totals
from rateio.operators.reports import Reports
from rateio.operators.summaries import compute_post_totals, with_contracts
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import materialize
from rateio.sinks.tables import publish
from rateio.sources.workbooks import decode_sheets


def review_files(files: DataFrame, mapping_file: DataFrame, output: str) -> DataFrame:
    """Write the `figures`, `records`, `summary` and `unmapped_posts` tables for report files, and return `figures`.

    `mapping_file` holds a single workbook. If it is invalid, `MappingError` is raised and nothing is written.
    """
    spark = files.sparkSession
    sheets, lookup = run_concurrently(
        spark,
        lambda: decode_sheets(files),
        lambda: load_lookup_from_workbook(mapping_file),
    )
    reports = Reports.from_rows(sheets.rows_as("report_id"))
    posts = materialize(
        assign_contracts_to_totals(compute_post_totals(reports.records()), lookup),
        "posts",
    )
    metrics = compute_file_metrics(sheets.files, reports, posts, lookup)
    insert_at = metrics.columns.index("mapping_size")
    mapping_id = mapping_file.select("file_id").scalar().alias("mapping_file_id")
    metrics = metrics.select(
        *metrics.columns[:insert_at], mapping_id, *metrics.columns[insert_at:]
    )
    published_metrics, *_ = run_concurrently(
        spark,
        lambda: publish(metrics, f"{output}/figures"),
        lambda: publish(with_contracts(reports.records(), posts), f"{output}/records"),
        lambda: publish_summaries(posts, output),
    )
    return published_metrics


def audit_cells(files: DataFrame, output: str) -> DataFrame:
    """Write the `mistyped_cells` and `failed_files` tables for report files, and return `mistyped_cells`."""
    sheets = decode_sheets(files)
    reports = Reports.from_rows(sheets.rows_as("report_id"))
    status = with_file_status(
        sheets.files, reports.verdicts(), compute_post_totals(reports.records())
    )
    failed = status.filter("status IN ('unreadable', 'bad_layout')").select(
        "file_id", "file_name", "status", "detail"
    )
    type_mismatches, _ = run_concurrently(
        files.sparkSession,
        lambda: publish(
            find_cell_type_mismatches(sheets.odd_cells, reports),
            f"{output}/mistyped_cells",
        ),
        lambda: publish(failed, f"{output}/failed_files"),
    )
    return type_mismatches
