"""Incrementally maintain the ledger table as batches of uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.operators.ledger import get_latest_uploads
from rateio.operators.uploads import (
    BRANCH_MONTH_KEY,
    deduplicate_uploads,
    filter_uploads_with_records,
)
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize
from rateio.sinks.tables import StoredTable

_LEDGER_SCHEMA = (
    "report_id BIGINT, row_no BIGINT, branch_id BIGINT, benefit_month DATE, name STRING, tax_id STRING, post STRING,"
    " amount DECIMAL(24, 6), contract STRING"
)
_LEDGER_COLUMNS = [
    "report_id",
    "row_no",
    *BRANCH_MONTH_KEY,
    "name",
    "tax_id",
    "post",
    "amount",
    "contract",
]
_LATEST_UPLOADS_SCHEMA = (
    "branch_id BIGINT, benefit_month DATE, uploaded_at TIMESTAMP_NTZ, report_id BIGINT"
)


class StoredLedger:
    """Manages the `ledger` and `winners` (latest upload per branch and month) tables, both partitioned by month.

    Their contents do not depend on how uploads are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.records = StoredTable(
            spark,
            f"{output}/ledger",
            BRANCH_MONTH_KEY,
            _LEDGER_SCHEMA,
            partition_by="benefit_month",
        )
        self.winners = StoredTable(
            spark,
            f"{output}/winners",
            BRANCH_MONTH_KEY,
            _LATEST_UPLOADS_SCHEMA,
            partition_by="benefit_month",
        )

    def load(self, uploads: DataFrame, assigned_records: DataFrame) -> None:
        """Upsert a batch of upload log rows. `assigned_records` must include their reports' records, with contracts.

        An upload replaces all records for its branch and month if it is non-empty and newer than the stored upload.
        Existing ledger records are never read, and `winners` is read only for the batch's months. `winners` is written
        last, so an interrupted load is safe to retry.
        """
        candidates = materialize(
            get_latest_uploads(
                filter_uploads_with_records(
                    deduplicate_uploads(uploads), assigned_records
                )
            ),
            "offered",
        )
        months = candidates.agg(F.collect_set("benefit_month")).first()[0]
        existing = self.winners.read().filter(F.col("benefit_month").isin(months))
        newer_uploads = materialize(
            candidates.join(
                existing.selectExpr(
                    *BRANCH_MONTH_KEY, "(uploaded_at, report_id) AS held"
                ),
                BRANCH_MONTH_KEY,
                "left",
            )
            .filter("held IS NULL OR (uploaded_at, report_id) > held")
            .drop("held"),
            "newer",
        )
        self.records.upsert(
            skew_join(assigned_records, newer_uploads, ["report_id"]).select(
                *_LEDGER_COLUMNS
            ),
            outdated=newer_uploads,
        )
        self.winners.upsert(newer_uploads)

    def read(self) -> DataFrame:
        """Return the current ledger records, excluding superseded ones."""
        return self.records.read()

    def compact(self) -> None:
        """Compact all previous loads into one, dropping superseded reports. Recommended every few dozen loads."""
        self.records.compact()
        self.winners.compact()
