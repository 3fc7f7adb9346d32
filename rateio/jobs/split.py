"""The main job: split every report by contract and write one ZIP of workbooks per report.

The output folder contains `archives/<report_id>/<archive name>` and the `status`, `summary`, `unmapped_posts` and
`manifest` tables. After a rerun, `archives` contains only the files listed in the new manifest.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.conventions import FIRST_YEAR, LAST_YEAR, MAX_SHEET_RECORDS
from rateio.functions.months import benefit_month
from rateio.jobs.inputs import Inputs
from rateio.jobs.intake import load_lookup_from_path
from rateio.operators import exports, summaries
from rateio.operators.files import get_export_status_by_file, compute_file_metrics
from rateio.operators.mapping import Mappings, assign_contracts_to_totals
from rateio.operators.mapping_changes import (
    resolve_upload_mappings,
    with_mapping_status,
)
from rateio.operators.reports import Reports
from rateio.plans.concurrency import run_concurrently
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize
from rateio.sinks.archives import write_archives
from rateio.sinks.manifests import publish_manifest
from rateio.sinks.tables import publish
from rateio.sinks.workbooks import render_workbooks, write_workbooks
from rateio.sources.folders import list_files
from rateio.sources.workbooks import decode_sheets


@dataclass(frozen=True)
class Export:
    """An export plan, built before any output file is written.

    `records` is materialized, `posts` holds the totals and contract per report and post spelling, and `status` marks
    which reports can be exported. `settings` holds `benefit_month` and `include_unmapped` per `report_id`. For a report
    without settings, the benefit month is the month after `run_date`, which defaults to today.
    """

    records: DataFrame
    posts: DataFrame
    status: DataFrame
    settings: DataFrame
    run_date: datetime.date | None = None

    @classmethod
    def plan(
        cls,
        records: DataFrame,
        layout_results: DataFrame,
        lookup: DataFrame,
        settings: DataFrame,
        run_date: datetime.date | None = None,
        max_sheet_records: int = MAX_SHEET_RECORDS,
    ) -> "Export":
        """Plan an export from materialized records and layout validation results, using one lookup for all reports."""
        posts = materialize(
            assign_contracts_to_totals(summaries.compute_post_totals(records), lookup),
            "posts",
        )
        status = summaries.report_status(
            layout_results,
            summaries.compute_contract_totals(posts),
            settings,
            max_sheet_records,
        )
        return cls(records, posts, status, settings, run_date)

    @classmethod
    def plan_by_upload(
        cls,
        records: DataFrame,
        layout_results: DataFrame,
        mappings: Mappings,
        uploads: DataFrame,
    ) -> "Export":
        """Plan an export using each upload's own mapping. Reports without a valid mapping are not exported."""
        resolved = materialize(resolve_upload_mappings(uploads, mappings), "runs")
        totals = skew_join(
            summaries.compute_post_totals(records),
            resolved.filter("mapping_ok"),
            ["report_id"],
        )
        posts = materialize(
            assign_contracts_to_totals(
                totals, mappings.lookups(), within=["mapping_id"]
            ),
            "posts",
        )
        status = summaries.report_status(
            layout_results, summaries.compute_contract_totals(posts), uploads
        )
        return cls(records, posts, with_mapping_status(status, resolved), uploads)

    @classmethod
    def from_tables(
        cls,
        inputs: Inputs,
        run_date: datetime.date | None = None,
        upload_mappings: bool = False,
    ) -> "Export":
        """Plan the export of all decoded reports, using each report's upload settings."""
        if upload_mappings:
            records = inputs.stored_records()
            return cls.plan_by_upload(
                records, inputs.reports.verdicts(), inputs.mappings, inputs.uploads
            )
        records, lookup = inputs.with_lookup(inputs.stored_records)
        return cls.plan(
            records, inputs.reports.verdicts(), lookup, inputs.uploads, run_date
        )

    def assigned_records(self, workbooks: DataFrame) -> DataFrame:
        """Return the records of `workbooks` with their contracts, filtering posts first to join records only once."""
        posts = skew_join(self.posts, workbooks, exports.WORKBOOK_KEY, "left_semi")
        return summaries.with_contracts(self.records, posts)

    def sheet_lines(self) -> DataFrame:
        """Return the header, record and total lines of every workbook."""
        totals = summaries.compute_contract_totals(self.posts)
        run_date = self.run_date or datetime.date.today()
        named_totals = exports.with_export_names(
            exports.with_export_settings(totals, self.settings, run_date)
        )
        workbooks = materialize(
            exports.filter_exportable_contracts(named_totals, self.status), "workbooks"
        )
        return exports.sheet_lines(
            self.assigned_records(workbooks),
            workbooks,
            names=["archive_name", "entry_name"],
        )

    def archives(self, output: str) -> DataFrame:
        """Return a lazy manifest. The archives are written as a side effect of evaluating it."""
        return write_archives(
            render_workbooks(self.sheet_lines(), order=exports.LINE_ORDER),
            f"{output}/archives",
        )

    def deliver(self, output: str, files: DataFrame | None = None) -> DataFrame:
        """Write the archives and their accompanying tables, and return the manifest.

        If the source `files` are given, status is reported per file.
        """
        status = (
            self.status
            if files is None
            else get_export_status_by_file(files, self.status)
        )
        manifest, *_ = run_concurrently(
            self.records.sparkSession,
            lambda: publish_manifest(
                self.archives(output), f"{output}/manifest", f"{output}/archives"
            ),
            lambda: publish(status, f"{output}/status"),
            lambda: publish_summaries(self.posts, output),
        )
        return manifest

    def deliver_unzipped(self, output: str) -> DataFrame:
        """Write the status table and `workbooks/<report_id>/<entry name>`, and return the workbook manifest."""
        folder = f"{output}/workbooks"
        relative_path = F.concat_ws(
            "/", "report_id", exports.safe_file_name("entry_name")
        )
        workbooks = render_workbooks(
            self.sheet_lines().drop("archive_name"), order=exports.LINE_ORDER
        )
        written_files = write_workbooks(workbooks, folder, relative_path)
        manifest, _ = run_concurrently(
            self.records.sparkSession,
            lambda: publish_manifest(written_files, f"{output}/workbook_files", folder),
            lambda: publish(self.status, f"{output}/status"),
        )
        return manifest


def publish_summaries(posts: DataFrame, output: str) -> None:
    """Write the `summary` and `unmapped_posts` tables from per-report post totals with contracts assigned."""
    run_concurrently(
        posts.sparkSession,
        lambda: publish(
            summaries.build_contract_summary(summaries.compute_contract_totals(posts)),
            f"{output}/summary",
        ),
        lambda: publish(
            summaries.list_posts(summaries.filter_unmapped(posts)),
            f"{output}/unmapped_posts",
        ),
    )


def split_tables(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: datetime.date | None = None,
    upload_mappings: bool = False,
) -> DataFrame:
    """Split the decoded reports in `data_dir`, and return the manifest.

    Each report takes its benefit month and `include_unmapped` flag from its upload. Reports without an upload use the
    month after `run_date`, which defaults to today. Contracts come from the current mapping. With `upload_mappings`,
    they come from each upload's own mapping, and reports without an upload are listed but not exported.
    """
    return Export.from_tables(
        Inputs(spark, data_dir), run_date, upload_mappings
    ).deliver(output)


def split_folder(
    spark: SparkSession,
    folder: str,
    mapping_file: str,
    output: str,
    month: int | None = None,
    year: int | None = None,
    include_unmapped: bool = True,
    register: DataFrame | None = None,
) -> DataFrame:
    """Split the report workbooks in `folder` using the `mapping_file` workbook, and return the manifest.

    The benefit month is the month after the file was received, unless overridden by `month` or `year`. The `figures`
    table holds each file's summary metrics and printed period, for reconciling the archives.
    """
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"The month must be from 1 to 12, not {month}.")
    if year is not None and not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(
            f"The year must be from {FIRST_YEAR} to {LAST_YEAR}, not {year}."
        )

    def parse_reports() -> tuple[DataFrame, Reports, DataFrame]:
        sheets = decode_sheets(list_files(spark, folder, register))
        parsed = Reports.from_rows(sheets.rows_as("report_id"))
        return sheets.files, parsed, materialize(parsed.records(), "records")

    (files, reports, records), lookup = run_concurrently(
        spark, parse_reports, lambda: load_lookup_from_path(spark, mapping_file)
    )
    settings = files.withColumns(
        {
            "report_id": F.col("file_id"),
            "benefit_month": benefit_month("received_at", F.lit(month), F.lit(year)),
            "include_unmapped": F.lit(include_unmapped),
        }
    )
    export = Export.plan(records, reports.verdicts(), lookup, settings)
    manifest, _ = run_concurrently(
        spark,
        lambda: export.deliver(output, files),
        lambda: publish(
            compute_file_metrics(files, reports, export.posts, lookup),
            f"{output}/figures",
        ),
    )
    return manifest
