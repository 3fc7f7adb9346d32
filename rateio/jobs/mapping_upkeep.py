"""Incrementally update stored tables as new mapping versions are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.operators.mapping import Mappings, look_up_contracts, find_valid_headers
from rateio.operators.mapping_changes import (
    get_changed_keys,
    find_contract_reassignments,
)
from rateio.plans.concurrency import run_concurrently
from rateio.sinks.tables import StoredTable, publish

_MERGED_MAPPING_SCHEMA = (
    "post_key STRING, contract STRING, is_active BOOLEAN,"
    " first_mapping_id BIGINT, changed_mapping_id BIGINT, n_changes BIGINT"
)


def merge_new_versions(
    mappings: Mappings, output: str, versions_per_commit: int = 5
) -> DataFrame:
    """Merge pending default mapping versions into `output/mapping` in order, and return that table.

    Each commit records the merged versions, so a restart resumes from the next one. `output/skipped_versions` lists
    versions that are invalid or arrived after a newer version had been merged.
    """
    spark = mappings.versions.sparkSession
    table = StoredTable(
        spark, f"{output}/mapping", key=["post_key"], schema=_MERGED_MAPPING_SCHEMA
    )
    merged_ids = table.progress().get("merged", [])
    pending_ids = _get_pending_versions(mappings, merged_ids)

    def merge_pending() -> None:
        for start in range(0, len(pending_ids), versions_per_commit):
            batch_ids = pending_ids[start : start + versions_per_commit]
            changes = get_changed_keys(
                table.read(), mappings.lookups(batch_ids), batch_ids
            )
            table.upsert(
                changes,
                progress={"merged": merged_ids + pending_ids[:start] + batch_ids},
            )

    skipped_versions = (
        mappings.defaults()
        .filter(~F.col("mapping_id").isin(merged_ids + pending_ids))
        .join(find_valid_headers(mappings.sheet_rows), "mapping_id", "left")
        .selectExpr(
            "mapping_id", "IF(post_idx IS NULL, 'unusable', 'superseded') AS reason"
        )
    )
    run_concurrently(
        spark,
        merge_pending,
        lambda: publish(skipped_versions, f"{output}/skipped_versions"),
    )
    return table.read()


def _get_pending_versions(mappings: Mappings, merged_ids: list[int]) -> list[int]:
    """Return the IDs of valid default versions after the last merged one, oldest first.

    The version log is small enough to collect to the driver.
    """
    versions = mappings.usable_defaults().select("saved_at", "mapping_id").collect()
    ids = [mapping_id for _, mapping_id in sorted(versions)]
    return ids[
        max(
            (i + 1 for i, mapping_id in enumerate(ids) if mapping_id in merged_ids),
            default=0,
        ) :
    ]


class ContractOutputs:
    """Manages the `records` table of assigned records, hash-partitioned by contract into `n_buckets` buckets.

    The bucket count must stay fixed for the lifetime of the table. Any Parquet reader sees only the current rows.
    """

    def __init__(self, spark: SparkSession, output: str, n_buckets: int = 64):
        self.output = output
        self.bucket = F.pmod(F.xxhash64("contract"), F.lit(n_buckets))
        self.table = StoredTable(spark, f"{output}/records", partition_by="bucket")

    def store(self, assigned_records: DataFrame) -> None:
        """Overwrite the table with `assigned_records`, which must have `post_key` and `contract` columns."""
        self.table.replace(self._in_buckets(assigned_records))

    def read(self) -> DataFrame:
        """Return the stored records."""
        return self.table.read().drop("bucket")

    def update(self, lookup: DataFrame) -> DataFrame:
        """Reassign contracts using `lookup`, and return the outputs that must be resent (`to_resend`).

        Only buckets whose contracts gain or lose records are rewritten. Contracts left with no records are dropped.
        """
        stored_records = self.table.read()
        reassignments = publish(
            find_contract_reassignments(stored_records, lookup),
            f"{self.output}/to_resend",
        )
        if buckets := reassignments.agg(F.collect_set(self.bucket)).first()[0]:
            affected_records = stored_records.filter(
                F.col("bucket").isin(buckets)
            ).drop("contract")
            self.table.rewrite(
                buckets,
                self._in_buckets(
                    look_up_contracts(affected_records, lookup).select(
                        *stored_records.columns
                    )
                ),
            )
        return reassignments

    def _in_buckets(self, assigned_records: DataFrame) -> DataFrame:
        """Add `bucket` and rebalance on it, so small buckets produce one file and large ones are split across tasks."""
        return assigned_records.withColumn("bucket", self.bucket).hint(
            "rebalance", "bucket"
        )
