"""Recompute contract totals whenever a new version of the default mapping is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.functions.money import combined_totals
from rateio.functions.text import text_key
from rateio.operators.mapping import (
    Mappings,
    look_up_contracts,
    get_latest_mapping_id,
    materialize_lookup,
    find_valid_headers,
)
from rateio.operators.summaries import compute_post_totals
from rateio.plans.scratch import materialize
from rateio.streaming.job import StreamingJob

_TOTALS_SCHEMA = "contract STRING, mapping_id BIGINT, n_reports BIGINT, n_records BIGINT, total_amount DECIMAL(34, 6)"


class MappingUpdateStream(StreamingJob):
    """Logs every mapping version, valid or not, to `versions` and maintains `totals` using the latest valid default.

    Reports are pre-aggregated by post, so a new version only needs a join on those totals, not a rescan of the sheets.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        records: DataFrame,
        mapping_rows: DataFrame,
    ):
        super().__init__(spark, output)
        self.posts = materialize(
            compute_post_totals(records)
            .withColumn("post_key", text_key("post"))
            .drop("post"),
            "post_totals",
        )
        self.mapping_rows = mapping_rows
        self.versions = self.table("versions")
        self.totals = self.table("totals", _TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        versions_with_headers = stream.join(
            find_valid_headers(self.mapping_rows), "mapping_id", "left"
        )
        return versions_with_headers.selectExpr(
            *stream.columns, "post_idx IS NOT NULL AS is_usable"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.versions.append_batch(batch_id, batch)
        mappings = Mappings(self.mapping_rows, self.versions.read())
        active_id = get_latest_mapping_id(mappings.defaults().filter("is_usable"))
        if active_id == self.totals.progress().get("mapping_id"):
            return
        updated_totals = (
            look_up_contracts(self.posts, materialize_lookup(mappings.sheet(active_id)))
            .groupBy("contract")
            .agg(
                F.expr(f"{active_id}L AS mapping_id"),
                F.expr("count(DISTINCT report_id) AS n_reports"),
                *combined_totals(),
            )
        )
        self.totals.replace(updated_totals, {"mapping_id": active_id})

    def result(self) -> DataFrame:
        """Return the report count, record count and total amount per contract under the active mapping version."""
        return self.totals.read()
