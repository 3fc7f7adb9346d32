"""Access to the input tables and the derived datasets that most jobs use."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.operators.ledger import build_ledger
from rateio.operators.mapping import (
    Mappings,
    assign_contracts,
    assign_contracts_to_totals,
    materialize_lookup,
)
from rateio.operators.outline import materialize_outline
from rateio.operators.posts import post_counts
from rateio.operators.reports import RECORD_COLUMNS, Reports
from rateio.operators.summaries import compute_post_totals
from rateio.operators.uploads import deduplicate_uploads
from rateio.plans.concurrency import run_concurrently
from rateio.plans.partitioning import repartition_small_scan
from rateio.plans.scratch import materialize
from rateio.sources.tables import read_table


class Inputs:
    """Reader for the tables in `data_dir`. Precomputed datasets, such as the outline, are cached per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """All report sheet rows. Adjacent rows share a partition to keep partial aggregation effective."""
        return repartition_small_scan(
            self.table("report_rows"), "report_id", F.expr("row_no DIV 1024")
        )

    @cached_property
    def reports(self) -> Reports:
        """All reports, with their materialized outline."""
        return Reports(self.sheet_rows, materialize_outline(self.table("report_rows")))

    @cached_property
    def uploads(self) -> DataFrame:
        """Deduplicated uploads, each with its benefit month."""
        return deduplicate_uploads(self.table("report_uploads"))

    @cached_property
    def mappings(self) -> Mappings:
        """All versions of the mapping."""
        return Mappings(self.table("mapping_rows"), self.table("mapping_versions"))

    @cached_property
    def current_mapping_id(self) -> int:
        """The ID of the current default mapping version. Raises `MappingError` if there is no valid one."""
        return self.mappings.current_id()

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup table for the current mapping."""
        return materialize_lookup(self.mappings.sheet(self.current_mapping_id))

    def with_lookup[T](self, prepare: Callable[[], T]) -> tuple[T, DataFrame]:
        """Return the result of `prepare()` and the current lookup table, which is validated and built concurrently."""
        result, lookup = run_concurrently(self.spark, prepare, lambda: self.lookup)
        return result, lookup

    def assigned_records(self) -> DataFrame:
        """Return all records with `post_key` and `contract` added."""
        return assign_contracts(*self.with_lookup(lambda: self.reports.records()))

    def assigned_totals(self) -> DataFrame:
        """Return totals per report and post with `post_key` and `contract` added."""
        return assign_contracts_to_totals(
            *self.with_lookup(lambda: compute_post_totals(self.reports.records()))
        )

    def post_counts(self) -> DataFrame:
        """Count records per `post_key` across all reports."""
        return post_counts(self.reports.records())

    def stored_records(self, *columns: str) -> DataFrame:
        """Materialize `report_id` and the given record columns (default: all) for jobs that read them twice."""
        select_exprs = ["report_id", *columns] if columns else RECORD_COLUMNS
        return materialize(self.reports.records().selectExpr(*select_exprs), "records")

    def stored_assigned_records(self, *columns: str) -> DataFrame:
        """Materialize the same columns as `stored_records`, plus each record's `contract`."""
        select_exprs = ["report_id", *columns] if columns else RECORD_COLUMNS
        return materialize(
            self.assigned_records().selectExpr(*select_exprs, "contract"), "records"
        )

    def ledger_records(self, *columns: str) -> DataFrame:
        """Build the ledger with the given columns plus report, branch and month, without assigning contracts."""
        return build_ledger(self.stored_records(*columns), self.uploads)

    def ledger(self, *columns: str) -> DataFrame:
        """Build the ledger with the given columns plus report, branch, month and contract."""
        return build_ledger(self.stored_assigned_records(*columns), self.uploads)

    def ledger_totals(self) -> DataFrame:
        """Build the ledger aggregated by report and post, for jobs that do not need record-level detail."""
        return build_ledger(
            materialize(self.assigned_totals().drop("post"), "post_totals"),
            self.uploads,
        )
