"""Streaming jobs that consume the upload log. The reports and mapping it references are static inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.functions.money import combined_totals
from rateio.operators.ledger import get_latest_uploads
from rateio.operators.summaries import compute_contract_totals, filter_unmapped
from rateio.operators.uploads import (
    BRANCH_MONTH_KEY,
    with_benefit_month,
    filter_uploads_with_records,
)
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize
from rateio.streaming.job import StreamingJob

_TOTALS_SCHEMA = "n_records BIGINT, total_amount DECIMAL(34, 6)"


class MonthlyTotalsStream(StreamingJob):
    """Maintains `totals` per month and contract. A branch's corrected report supersedes its earlier one.

    The state store tracks the latest upload per branch and month, and `shares` stores each one's contract totals.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, assigned_totals: DataFrame):
        super().__init__(spark, output)
        self.reports = materialize(
            compute_contract_totals(assigned_totals), "contract_totals"
        )
        self.shares = self.table("shares", key=BRANCH_MONTH_KEY)
        self.totals = self.table(
            "totals",
            f"benefit_month DATE, contract STRING, n_branches BIGINT, {_TOTALS_SCHEMA}",
            key=["benefit_month"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_uploads(
            filter_uploads_with_records(with_benefit_month(stream), self.reports)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.shares.upsert_batch(
            batch_id, skew_join(self.reports, batch, ["report_id"]), batch
        )
        affected_months = batch.select("benefit_month").distinct()
        updated_totals = (
            skew_join(
                self.shares.read(), affected_months, ["benefit_month"], "left_semi"
            )
            .groupBy("benefit_month", "contract")
            .agg(F.expr("count(*) AS n_branches"), *combined_totals())
        )
        self.totals.upsert_batch(batch_id, updated_totals, affected_months)

    def result(self) -> DataFrame:
        """Return the branch count, record count and total amount per month and contract."""
        return self.totals.read()


class UnmappedAlertStream(StreamingJob):
    """Maintains `alerts`, with one row per unmapped post holding its first-seen time and running totals."""

    def __init__(self, spark: SparkSession, output: str, assigned_totals: DataFrame):
        super().__init__(spark, output)
        post_totals = (
            filter_unmapped(assigned_totals)
            .groupBy("report_id", "post_key")
            .agg(*combined_totals())
        )
        self.unmapped_posts = materialize(post_totals, "unmapped_posts")
        self.alerts = self.table(
            "alerts",
            f"post_key STRING, first_report_id BIGINT, first_seen_at TIMESTAMP_NTZ, n_reports BIGINT, {_TOTALS_SCHEMA}",
            key=["post_key"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["report_id"]).select("report_id", "uploaded_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        occurrences = (
            skew_join(self.unmapped_posts, batch, ["report_id"])
            .withColumnsRenamed(
                {"report_id": "first_report_id", "uploaded_at": "first_seen_at"}
            )
            .withColumn("n_reports", F.lit(1))
        )
        existing_alerts = self.alerts.read().join(
            occurrences.select("post_key").distinct(), "post_key", "left_semi"
        )
        updated_alerts = (
            occurrences.unionByName(existing_alerts)
            .groupBy("post_key")
            .agg(
                F.expr(
                    "min_by(first_report_id, (first_seen_at, first_report_id)) AS first_report_id"
                ),
                F.expr("min(first_seen_at) AS first_seen_at"),
                F.expr("sum(n_reports) AS n_reports"),
                *combined_totals(),
            )
        )
        self.alerts.upsert_batch(batch_id, updated_alerts)

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()


class UploadSessionStream(StreamingJob):
    """Maintains upload `sessions` per branch, starting a new session after more than `gap_minutes` of inactivity.

    Spark's built-in session windows require a watermark, which would drop late uploads. Instead, stored sessions and
    new uploads are merged as intervals, so a late upload can extend a session or merge two sessions.
    """

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30):
        super().__init__(spark, output)
        self.gap = f"{gap_minutes} MINUTES"
        self.sessions = self.table(
            "sessions",
            "branch_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,"
            " n_uploads BIGINT, last_report_id BIGINT",
            key=["branch_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["report_id"]).selectExpr(
            "branch_id",
            "uploaded_at AS started_at",
            "uploaded_at AS ended_at",
            "1L AS n_uploads",
            "report_id AS last_report_id",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_branches = batch.select("branch_id").distinct()
        # Uploads in the same gap-sized tumbling window share a session. Pre-aggregating them limits each branch to
        # one row per window.
        partial_sessions = _merge_intervals(
            batch.withColumn("together", F.window("started_at", self.gap))
        )
        window_spec = "PARTITION BY branch_id ORDER BY started_at, last_report_id"
        previous_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        sessionized = (
            partial_sessions.unionByName(
                self.sessions.read().join(affected_branches, "branch_id", "left_semi")
            )
            .withColumn(
                "after_pause",
                F.expr(f"started_at > {previous_max_end} + INTERVAL {self.gap}"),
            )
            .withColumn(
                "together", F.expr(f"count_if(after_pause) OVER ({window_spec})")
            )
        )
        self.sessions.upsert_batch(
            batch_id, _merge_intervals(sessionized), affected_branches
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.sessions.read()


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("branch_id", "together")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_uploads) AS n_uploads"),
            F.expr(
                "max_by(last_report_id, (ended_at, last_report_id)) AS last_report_id"
            ),
        )
        .drop("together")
    )
