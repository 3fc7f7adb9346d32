"""Ingest report workbooks as they arrive in a folder and assign their records to contracts."""

from pyspark.sql import DataFrame, SparkSession

from rateio import storage
from rateio.functions.money import record_totals
from rateio.jobs.intake import quarantine_failed_files
from rateio.operators.files import with_file_status
from rateio.operators.mapping import assign_contracts_to_totals
from rateio.operators.reports import Reports
from rateio.operators.summaries import compute_post_totals, with_contracts
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import materialize, scratch_scope
from rateio.sources.folders import LISTING_SCHEMA, list_files
from rateio.sources.workbooks import decode_sheets
from rateio.streaming.job import StreamingJob

_RECORDS_SCHEMA = "file_id BIGINT, row_no BIGINT, name STRING, tax_id STRING, post STRING, amount DECIMAL(24, 6), contract STRING"


class ReportFileStream(StreamingJob):
    """Appends each file's records to `records` and its outcome to `status`, and copies failed files to `quarantine`.

    The stream reads from `arrivals`, a log of discovered files. Spark's built-in file source would list the folder in
    a single process and silently skip empty and hidden files.
    """

    def __init__(
        self, spark: SparkSession, output: str, folder: str, lookup: DataFrame
    ):
        super().__init__(spark, output)
        self.folder = folder
        self.lookup = lookup
        self.records = self.table("records", _RECORDS_SCHEMA)
        self.status = self.table("status", "file_id BIGINT")

    def poll(self) -> None:
        """List the input folder once and process any new files."""
        with scratch_scope(self.spark):
            self.take(list_files(self.spark, self.folder))

    def take(self, listing: DataFrame) -> None:
        """Process the new files in `listing`. Producers can pass their own manifest to avoid listing the folder."""
        log_path = storage.qualify_path(self.spark, f"{self.output}/arrivals")
        storage.make_folder(log_path)
        seen_files = self.spark.read.schema(LISTING_SCHEMA).parquet(
            storage.escape_glob(log_path)
        )
        new_files = listing.join(seen_files, "path", "left_anti")
        if not new_files.isEmpty():
            new_files.write.parquet(log_path, mode="append")
        self.catch_up(
            self.spark.readStream.schema(LISTING_SCHEMA).parquet(
                storage.escape_glob(log_path)
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sheets = decode_sheets(batch)
        reports = Reports.from_rows(sheets.rows_as("report_id"))
        post_totals = materialize(
            assign_contracts_to_totals(
                compute_post_totals(reports.records()), self.lookup
            ),
            "posts",
        )

        def write_records() -> None:
            assigned_records = with_contracts(reports.records(), post_totals)
            self.records.append_batch(
                batch_id, assigned_records.withColumnRenamed("report_id", "file_id")
            )

        def quarantine_and_write_status() -> None:
            status = materialize(
                with_file_status(sheets.files, reports.verdicts(), post_totals),
                "status",
            )
            quarantine_failed_files(batch, status, f"{self.output}/quarantine")
            self.status.append_batch(batch_id, status)

        run_concurrently(self.spark, write_records, quarantine_and_write_status)

    def result(self) -> DataFrame:
        """Return the record count and total amount per file and contract."""
        return self.records.read().groupBy("file_id", "contract").agg(*record_totals())
