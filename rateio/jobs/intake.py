"""Ingest directories of report and mapping workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio import storage
from rateio.conventions import MAPPING_SHEET
from rateio.errors import MappingError
from rateio.operators.files import (
    with_file_status,
    find_invalid_mappings,
    with_duplicate_of,
)
from rateio.operators.mapping import (
    build_lookups,
    parse_mapping_entries,
    materialize_lookup,
)
from rateio.operators.reports import Reports
from rateio.operators.summaries import compute_post_totals
from rateio.plans.concurrency import run_concurrently
from rateio.sinks.tables import publish
from rateio.sources.folders import list_files, unpack_files, with_content
from rateio.sources.workbooks import decode_sheets


def scan_folder(
    spark: SparkSession, input_dir: str, output: str, registry: DataFrame | None = None
) -> DataFrame:
    """Decode the first sheet of each workbook in `input_dir`. Writes the `sheet_rows` and `unreadable_files` tables."""
    sheets = decode_sheets(list_files(spark, input_dir, registry))
    rows, _ = run_concurrently(
        spark,
        lambda: publish(sheets.rows, f"{output}/sheet_rows"),
        lambda: publish(sheets.failures(), f"{output}/unreadable_files"),
    )
    return rows


def load_mapping_folder(
    spark: SparkSession, input_dir: str, output: str, registry: DataFrame | None = None
) -> DataFrame:
    """Load a lookup from each mapping workbook in `input_dir`. Writes the `lookups` and `unusable_files` tables."""
    sheets = decode_sheets(list_files(spark, input_dir, registry), MAPPING_SHEET)
    lookups = build_lookups(parse_mapping_entries(sheets.rows_as("mapping_id")))
    published_lookups, _ = run_concurrently(
        spark,
        lambda: publish(
            lookups.withColumnRenamed("mapping_id", "mapping_file_id"),
            f"{output}/lookups",
        ),
        lambda: publish(find_invalid_mappings(sheets), f"{output}/unusable_files"),
    )
    return published_lookups


def read_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """Return the file listing for the mapping workbook at `path`. Raises `MappingError` if it is missing."""
    if not storage.exists(storage.qualify_path(spark, path)):
        raise MappingError(f"The mapping workbook {path} does not exist.")
    return list_files(spark, path)


def load_lookup_from_path(spark: SparkSession, path: str) -> DataFrame:
    """Load the lookup from the mapping workbook at `path`. Raises `MappingError` if it is missing or invalid."""
    return load_lookup_from_workbook(read_mapping_file(spark, path))


def load_lookup_from_workbook(mapping_file: DataFrame) -> DataFrame:
    """Load the lookup from a file listing of exactly one mapping workbook. Raises `MappingError` if it is invalid."""
    sheets = decode_sheets(mapping_file, MAPPING_SHEET)
    n_files, failure, lookup = run_concurrently(
        mapping_file.sparkSession,
        sheets.files.count,
        lambda: find_invalid_mappings(sheets).first(),
        lambda: materialize_lookup(sheets.rows_as("mapping_id")),
    )
    if n_files != 1:
        raise MappingError(
            f"The mapping must be one workbook, but there are {n_files}."
        )
    if failure:
        raise MappingError(
            f"The mapping workbook {failure.file_name} is unusable: {failure.detail}."
        )
    return lookup


def triage_folder(
    spark: SparkSession, input_dir: str, output: str, registry: DataFrame | None = None
) -> DataFrame:
    """Classify the files in `input_dir` as valid, invalid or duplicate. Writes `status` and `quarantine`."""
    files = list_files(spark, input_dir, registry)
    sheets = decode_sheets(files)
    reports = Reports.from_rows(sheets.rows_as("report_id"))
    status = with_file_status(
        with_duplicate_of(sheets.files),
        reports.verdicts(),
        compute_post_totals(reports.records()),
    )
    status = publish(status, f"{output}/status")
    quarantine_failed_files(files, status, f"{output}/quarantine")
    return status


def quarantine_failed_files(
    files: DataFrame, status: DataFrame, quarantine_dir: str
) -> None:
    """Copy each failed file in `files` to `quarantine_dir/<status>`. Failure details are in the status table."""
    failed_files = files.join(
        status.filter("status != 'ok'").select("file_id", "status"), "file_id"
    )
    unpack_files(with_content(failed_files), quarantine_dir, subfolder=F.col("status"))
