"""Export one workbook per contract and month across all branches, for clients who do not want one per report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateio.conventions import MAX_SHEET_RECORDS
from rateio.functions.money import combined_totals, record_totals
from rateio.operators import exports
from rateio.plans.ordering import with_row_number
from rateio.plans.scratch import materialize
from rateio.sinks.manifests import publish_manifest
from rateio.sinks.tables import publish
from rateio.sinks.workbooks import render_workbooks, write_workbooks

_GROUP_KEYS = ["benefit_month", "contract"]
_WORKBOOK_KEYS = [*_GROUP_KEYS, "part_no"]
_SOURCE_KEYS = ["branch_id", "report_id"]
_LINE_ORDER = ["part", "branch_id", "row_no"]


def consolidate_ledger(
    ledger: DataFrame, output: str, sheet_records: int = MAX_SHEET_RECORDS
) -> DataFrame:
    """Export ledger records to `workbooks/<year-month>/<file name>` and return the `manifest` table.

    Records are sorted by branch, then source order. Records beyond `sheet_records` overflow into additional parts, each
    with its own header and total and written by a separate task. The `sources` table lists each part's source reports.
    """
    records, sources = _assign_parts(
        materialize(ledger.dropna(subset=_GROUP_KEYS), "ledger"), sheet_records
    )
    workbooks = exports.with_monthly_export_names(
        sources.groupBy(*_WORKBOOK_KEYS).agg(*combined_totals())
    )

    lines = exports.sheet_lines(
        records,
        materialize(workbooks, "workbooks"),
        _WORKBOOK_KEYS,
        ["file_name"],
        _LINE_ORDER,
    )
    workbook_dir = f"{output}/workbooks"
    relative_path = F.concat_ws(
        "/", F.date_format("benefit_month", "yyyy-MM"), "file_name"
    )
    written_files = write_workbooks(
        render_workbooks(lines, _WORKBOOK_KEYS, _LINE_ORDER),
        workbook_dir,
        relative_path,
    )
    manifest = publish_manifest(written_files, f"{output}/manifest", workbook_dir)
    publish(sources, f"{output}/sources")
    return manifest


def _assign_parts(ledger: DataFrame, sheet_records: int) -> tuple[DataFrame, DataFrame]:
    """Return the records with `part_no` added, and their materialized totals per part and report.

    Part numbers are derived from each branch's record count. Row numbers are computed only for branches that span a
    sheet boundary.
    """

    def part_number(offset_expr: str) -> Column:
        return F.expr(f"CAST(({offset_expr}) DIV {sheet_records} + 1 AS INT)")

    totals = materialize(_compute_report_totals(ledger), "shares")
    totals = totals.withColumn(
        "is_cut", part_number("offset") < part_number("offset + n_of_branch - 1")
    )
    # Both are empty unless a month overflows a sheet. Materialize them so the join planner knows their size.
    overflow_totals = materialize(
        totals.filter(F.col("offset") + F.col("n_of_branch") > sheet_records),
        "later_shares",
    )
    spanning_totals = materialize(overflow_totals.filter("is_cut"), "cut_shares")

    unsplit_records = _join_branch_offsets(ledger, overflow_totals, "left").filter(
        "is_cut IS NOT TRUE"
    )
    unsplit_records = unsplit_records.select(
        *ledger.columns, part_number("coalesce(offset, 0)").alias("part_no")
    )
    split_records = materialize(
        _join_branch_offsets(ledger, spanning_totals, "inner"), "cut_records"
    )
    split_records = with_row_number(
        split_records, "place", keys=[*_GROUP_KEYS, "offset"], order=["row_no"]
    )
    split_records = split_records.select(
        *ledger.columns, part_number("offset + place - 1").alias("part_no")
    )

    split_sources = split_records.groupBy(*_WORKBOOK_KEYS, *_SOURCE_KEYS).agg(
        *record_totals()
    )
    unsplit_sources = (
        totals.filter("NOT is_cut")
        .withColumn("part_no", part_number("offset"))
        .select(*split_sources.columns)
    )
    return unsplit_records.unionByName(split_records), materialize(
        unsplit_sources.unionByName(split_sources), "sources"
    )


def _compute_report_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate by month, contract and report, adding the branch's record count and `offset` (preceding records).

    The windows process one row per branch, regardless of how many records the contract has.
    """
    cumulative_count = F.sum("n_records").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("branch_id")
    )
    branch_size = F.sum("n_records").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("branch_id").rangeBetween(0, 0)
    )
    totals = ledger.groupBy(*_GROUP_KEYS, *_SOURCE_KEYS).agg(*record_totals())
    return totals.withColumns(
        {"offset": cumulative_count - branch_size, "n_of_branch": branch_size}
    )


def _join_branch_offsets(records: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    """Join `offset` and `is_cut` from the report totals. The join is null-safe, so unknown branches also match."""
    conditions = [
        F.expr(f"record.{key} <=> share.{key}") for key in (*_GROUP_KEYS, *_SOURCE_KEYS)
    ]
    return (
        records.alias("record")
        .join(totals.alias("share"), conditions, how)
        .select("record.*", "offset", "is_cut")
    )
