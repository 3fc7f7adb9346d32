"""Report parsing queries: layout detection, row classification, record extraction and cell normalization."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.operators import cells
from rateio.plans.concurrency import run_concurrently
from rateio.queries import output_folder
from rateio.sinks.tables import publish


def report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's header row, column positions and whether all required columns are present."""
    return Inputs(spark, data_dir).reports.layouts()


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sheet row as a record or with the reason it is dropped."""
    return (
        Inputs(spark, data_dir)
        .reports.classified()
        .select("report_id", "row_no", "kind")
    )


def report_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period, map code and start row of each accepted report's footer."""
    return Inputs(spark, data_dir).reports.metadata()


def parse_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all reports into cleaned employee records. Writes the `records` and `rejected_reports` tables."""
    reports, output = Inputs(spark, data_dir).reports, output_folder(spark, output)
    records, _ = run_concurrently(
        spark,
        lambda: publish(reports.records(), f"{output}/records"),
        lambda: publish(
            reports.verdicts().filter("NOT is_accepted").drop("is_accepted"),
            f"{output}/rejected_reports",
        ),
    )
    return records


def text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match key for each name or post spelling, showing which variants normalize to the same key."""
    return cells.key_spellings(Inputs(spark, data_dir).reports.record_rows())


def clean_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw tax ID with its digits-only form."""
    return cells.tax_id_spellings(Inputs(spark, data_dir).reports.record_rows())


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its parsed value, showing which are silently coerced to zero."""
    return cells.amount_spellings(Inputs(spark, data_dir).reports.record_rows())
