"""Incrementally compute contract totals per report from sheet rows that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.functions.money import combined_totals, record_totals
from rateio.operators.mapping import assign_contracts_to_totals
from rateio.operators.outline import (
    BLOCK_KEY,
    BLOCK_ROWS,
    find_boundary_candidates,
    build_report_outlines,
    with_block,
)
from rateio.operators.reports import Reports
from rateio.operators.summaries import compute_contract_totals
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import materialize
from rateio.streaming.job import BatchTable, StreamingJob

_SUMMARY_SCHEMA = "report_id BIGINT, block BIGINT, contract STRING, n_records BIGINT, total_amount DECIMAL(34, 6)"


class ContractSummaryStream(StreamingJob):
    """Maintains the `summary` table of totals per report block and contract.

    A late header or footer changes how earlier rows are parsed, so all rows are retained. Each batch recomputes only
    the blocks with new rows or a changed header or cutoff, so appending to a long report does not reprocess all of it.
    Rows are hash-partitioned by block into `n_buckets` buckets, and only the affected buckets are reread.
    Choose a larger `n_buckets` for larger datasets, and keep it fixed for the lifetime of the output.
    """

    def __init__(
        self, spark: SparkSession, output: str, lookup: DataFrame, n_buckets: int = 16
    ):
        super().__init__(spark, output)
        self.lookup = lookup
        self.sheet_rows = self.table("sheet_rows", partition_by="bucket")
        self.bucket = F.pmod(F.xxhash64(*BLOCK_KEY), F.lit(n_buckets))
        self.landmarks = self.table("landmarks")
        self.summary = self.table("summary", _SUMMARY_SCHEMA, key=BLOCK_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def append_rows(table: BatchTable, rows: DataFrame) -> None:
            table.append_batch(batch_id, rows.withColumn("batch_id", F.lit(batch_id)))

        bucketed_rows = (
            with_block(batch)
            .withColumn("bucket", self.bucket)
            .drop("block")
            .hint("rebalance", "bucket")
        )
        run_concurrently(
            self.spark,
            lambda: append_rows(self.sheet_rows, bucketed_rows),
            lambda: append_rows(self.landmarks, find_boundary_candidates(batch)),
        )
        boundaries = self.landmarks.read()
        affected_boundaries = boundaries.join(
            boundaries.filter(f"batch_id = {batch_id}").select("report_id"),
            "report_id",
            "left_semi",
        )
        previous_boundaries = affected_boundaries.filter(f"batch_id < {batch_id}")
        stale_blocks = materialize(
            _build_block_outline(affected_boundaries).subtract(
                _build_block_outline(previous_boundaries)
            ),
            "stale",
        )

        rows = self.sheet_rows.read().filter(
            F.col("bucket").isin(
                stale_blocks.agg(F.collect_set(self.bucket)).first()[0]
            )
        )
        # Use file statistics to skip files written before the first batch of any affected report.
        rows = rows.filter(
            F.col("batch_id")
            >= affected_boundaries.selectExpr("min(batch_id)").scalar()
        )
        post_totals = (
            with_block(Reports(rows, stale_blocks).records())
            .groupBy(*BLOCK_KEY, "post")
            .agg(*record_totals())
        )
        updated_totals = (
            assign_contracts_to_totals(post_totals, self.lookup)
            .groupBy(*BLOCK_KEY, "contract")
            .agg(*combined_totals())
        )
        self.summary.upsert_batch(batch_id, updated_totals, outdated=stale_blocks)

    def result(self) -> DataFrame:
        """Return the record count and total amount per report and contract."""
        return compute_contract_totals(self.summary.read())


def _build_block_outline(boundaries: DataFrame) -> DataFrame:
    """Build report outlines with `cutoff_row` set to null for blocks that precede the cutoff."""
    block_cutoff = F.expr(f"IF(cutoff_row DIV {BLOCK_ROWS} <= block, cutoff_row, NULL)")
    return build_report_outlines(boundaries).withColumn("cutoff_row", block_cutoff)
