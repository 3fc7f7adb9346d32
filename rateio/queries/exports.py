"""Export queries for decoded reports: file names, workbooks, archives and the contract-partitioned table."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.consolidate import consolidate_ledger
from rateio.jobs.inputs import Inputs
from rateio.jobs.resume import split_in_batches
from rateio.jobs.split import Export, split_tables
from rateio.operators import exports
from rateio.operators.mapping import assign_contracts
from rateio.plans.partitioning import skew_join
from rateio.queries import output_folder
from rateio.sinks.archives import read_archives
from rateio.sinks.contract_table import read_by_contract, write_by_contract
from rateio.sinks.tables import StoredTable
from rateio.sinks.workbooks import read_workbooks, summarise_workbooks

# Fallback date for reports without an upload. Fixed to keep export names deterministic; the CLI
# passes the current date instead.
RUN_DATE = datetime.date(2026, 1, 15)


def export_names(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Generate valid, collision-free archive, workbook and sheet names for each report and contract."""
    inputs = Inputs(spark, data_dir)
    contracts = inputs.assigned_totals().select("report_id", "contract").distinct()
    names = exports.with_export_names(
        exports.with_export_settings(contracts, inputs.uploads, run_date)
    )
    return names.drop("benefit_month", "include_unmapped")


def preview_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each workbook's header, record and total rows without writing any files."""
    lines = Export.from_tables(Inputs(spark, data_dir)).sheet_lines()
    return lines.select(
        "report_id", "contract", "line_no", "is_record", "texts", "amount"
    )


def export_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Write one workbook per report and contract, then read their rows back from the files."""
    export = Export.from_tables(Inputs(spark, data_dir), run_date)
    return read_workbooks(export.deliver_unzipped(output_folder(spark, output)))


def split_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Write one ZIP of per-contract workbooks for each report, then read back the archive entries."""
    return read_archives(
        split_tables(spark, data_dir, output_folder(spark, output), run_date)
    )


def split_with_upload_mappings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each upload's ZIP using the mapping from its original run, then read back the archive entries."""
    output = output_folder(spark, output)
    entries = read_archives(split_tables(spark, data_dir, output, upload_mappings=True))
    used_mappings = (
        StoredTable(spark, f"{output}/status")
        .read()
        .select("report_id", "used_mapping_id")
    )
    leading_cols = ["report_id", "contract", "used_mapping_id"]
    return skew_join(entries, used_mappings, ["report_id"]).select(
        *leading_cols, *entries.drop(*leading_cols).columns
    )


def consolidate_contract_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one ledger workbook per contract and month across all branches, then read back a summary of each."""
    ledger = Inputs(spark, data_dir).ledger()
    return summarise_workbooks(consolidate_ledger(ledger, output_folder(spark, output)))


def resume_split_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Stop the archive export halfway, resume it in a second run, and return the log of completed reports."""
    output = output_folder(spark, output)
    split_in_batches(spark, data_dir, output, run_date, waves=2, stop_after=1)
    return split_in_batches(spark, data_dir, output, run_date, waves=1).drop(
        "path", "archive_bytes"
    )


def split_by_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all records to the `by_contract` table, partitioned by contract, then read it back."""
    inputs = Inputs(spark, data_dir)
    path = f"{output_folder(spark, output)}/by_contract"
    write_by_contract(
        assign_contracts(*inputs.with_lookup(inputs.stored_records)), path
    )
    return read_by_contract(spark, path)
