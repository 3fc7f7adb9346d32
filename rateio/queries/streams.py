"""Streaming jobs backfilled from the input tables. Each returns the final result from its stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.jobs.inputs import Inputs
from rateio.queries import output_folder
from rateio.streaming.contract_summary import ContractSummaryStream
from rateio.streaming.mapping_updates import MappingUpdateStream
from rateio.streaming.replay import replay_rows
from rateio.streaming.uploads import (
    MonthlyTotalsStream,
    UnmappedAlertStream,
    UploadSessionStream,
)

_ROWS_PER_CHUNK = 10


def stream_contract_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain contract totals per report as sheet rows arrive in out-of-order chunks."""
    inputs = Inputs(spark, data_dir)
    job = ContractSummaryStream(spark, output_folder(spark, output), inputs.lookup)
    return replay_rows(
        job, inputs.sheet_rows, ["report_id", F.expr(f"row_no DIV {_ROWS_PER_CHUNK}")]
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each contract's monthly total as uploads and corrections arrive."""
    inputs = Inputs(spark, data_dir)
    job = MonthlyTotalsStream(
        spark, output_folder(spark, output), inputs.assigned_totals()
    )
    return replay_rows(job, inputs.table("report_uploads"), ["report_id"])


def stream_unmapped_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create and update one alert per unmapped post as uploads arrive."""
    inputs = Inputs(spark, data_dir)
    job = UnmappedAlertStream(
        spark, output_folder(spark, output), inputs.assigned_totals()
    )
    return replay_rows(job, inputs.table("report_uploads"), ["report_id"])


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize uploads by branch to identify branches that re-upload repeatedly."""
    job = UploadSessionStream(spark, output_folder(spark, output))
    return replay_rows(
        job, Inputs(spark, data_dir).table("report_uploads"), ["report_id"]
    )


def stream_mapping_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate contract totals whenever a new version of the default mapping is published."""
    inputs = Inputs(spark, data_dir)
    job = MappingUpdateStream(
        spark,
        output_folder(spark, output),
        inputs.reports.records(),
        inputs.table("mapping_rows"),
    )
    return replay_rows(job, inputs.table("mapping_versions"), ["mapping_id"])
