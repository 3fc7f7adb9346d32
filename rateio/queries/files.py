"""Jobs that ingest workbook files. The files are stored in tables and staged to a folder first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.jobs import intake, review
from rateio.jobs.split import split_folder
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import scratch_path
from rateio.queries import output_folder
from rateio.sinks.archives import read_archives
from rateio.sources.folders import list_files, unpack_files
from rateio.sources.tables import read_mapping_files, read_table
from rateio.sources.workbooks import read_legacy_sheet_rows
from rateio.streaming.replay import replay_files
from rateio.streaming.report_files import ReportFileStream


def scan_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the first sheet of every report workbook into a single table of sheet rows."""
    folder, file_metadata = _stage_files(read_table(spark, data_dir, "report_files"))
    return intake.scan_folder(
        spark, folder, output_folder(spark, output), file_metadata
    )


def scan_legacy_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sheet rows from reports and mappings saved in the binary .xls format."""
    return read_legacy_sheet_rows(
        read_table(spark, data_dir, "report_files"), read_mapping_files(spark, data_dir)
    )


def load_mapping_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lookup table from each valid mapping workbook."""
    folder, file_metadata = _stage_files(read_mapping_files(spark, data_dir))
    return intake.load_mapping_folder(
        spark, folder, output_folder(spark, output), file_metadata
    )


def triage_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each received file as valid, invalid or duplicate, and quarantine the invalid ones."""
    folder, file_metadata = _stage_files(read_table(spark, data_dir, "report_files"))
    status = intake.triage_folder(
        spark, folder, output_folder(spark, output), file_metadata
    )
    return status.select(
        "file_id", "status", "n_records", "total_amount", "duplicate_of", "detail"
    )


def review_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each report workbook's key metrics and stated period, and write its cleaned records and summaries."""
    files = list_files(
        spark, *_stage_files(read_table(spark, data_dir, "report_files"))
    )
    return review.review_files(
        files,
        _get_latest_file(read_mapping_files(spark, data_dir)),
        output_folder(spark, output),
    )


def audit_cell_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find dates, booleans, errors and placeholders in the name, tax ID, post and amount columns."""
    files = list_files(
        spark, *_stage_files(read_table(spark, data_dir, "report_files"))
    )
    return review.audit_cells(files, output_folder(spark, output))


def split_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split every report workbook using the latest mapping workbook, then read back the archive entries."""
    (reports_dir, file_metadata), (mapping_dir, _) = run_concurrently(
        spark,
        lambda: _stage_files(read_table(spark, data_dir, "report_files")),
        lambda: _stage_files(_get_latest_file(read_mapping_files(spark, data_dir))),
    )
    manifest = split_folder(
        spark,
        reports_dir,
        mapping_dir,
        output_folder(spark, output),
        register=file_metadata,
    )
    return read_archives(manifest).withColumnRenamed("report_id", "file_id")


def stream_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream report workbooks through a watched folder and aggregate the stored records by file and contract."""
    lookup = intake.load_lookup_from_workbook(
        _get_latest_file(read_mapping_files(spark, data_dir))
    )
    output = output_folder(spark, output)
    job = ReportFileStream(spark, output, f"{output}/inbox", lookup)
    return replay_files(job, read_table(spark, data_dir, "report_files"))


def _get_latest_file(files: DataFrame) -> DataFrame:
    return files.orderBy(F.desc("received_at"), F.desc("file_id")).limit(1)


def _stage_files(files: DataFrame) -> tuple[str, DataFrame]:
    """Write the files to a scratch folder and return its path and the file metadata (IDs, names and timestamps)."""
    folder = scratch_path(files.sparkSession, "files")
    return folder, unpack_files(files, folder)
