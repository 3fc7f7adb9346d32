"""Parquet tables with atomic commits."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateio import storage
from rateio.plans.partitioning import skew_join


class StoredTable:
    """A single-writer Parquet table that supports atomic replace, append and upsert.

    Each write goes to a new `commit=N` folder and becomes visible only once its commit marker (receipt) exists in
    `_commits`, so partial writes are never read. The marker also holds the writer's `progress` checkpoint, which is
    committed atomically with the data. Superseded data moves to `_superseded`, which Parquet readers ignore. Any
    Parquet reader can therefore read a table that has had no `upsert` since it was last replaced or compacted.

    `key` lists the key columns for `upsert`. `schema` allows the table to be read before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.key = list(key)
        self.schema = schema
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live_receipts())

    def replace(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self._commit("replace", df, df.schema, progress)

    def rewrite(self, partitions: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        self._commit("append", df, df.schema, None, partitions)

    def append(self, df: DataFrame, progress: dict | None = None) -> None:
        """Append `df` to the table."""
        self._commit("append", df, df.schema, progress)

    def upsert(
        self,
        df: DataFrame,
        outdated: DataFrame | None = None,
        progress: dict | None = None,
    ) -> None:
        """Delete the existing rows whose key is in `outdated` and insert `df`. Only the changes are written.

        Tables with a unique key can omit `outdated`: each new row then replaces the existing row with the same key.
        """
        if outdated is None:
            changes_df = df.selectExpr("*", "'replace' AS _change")
        else:
            changes_df = df.unionByName(
                outdated.selectExpr(*self.key, "'withdraw' AS _change"),
                allowMissingColumns=True,
            )
        self._commit("upsert", changes_df, df.schema, progress)

    def compact(self, beyond: int = 1) -> None:
        """Compact the table into one commit if it has more than `beyond` active commits, to keep reads fast."""
        if len(self._live_receipts()) > beyond:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current snapshot. The DataFrame stays valid until its data is replaced or rewritten."""
        receipts = self._live_receipts()
        if not receipts:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)

        metadata = self._load(receipts[-1])
        schema = StructType.fromJson(metadata["schema"])
        columns = schema.fieldNames()
        key = metadata["key"]
        folders = [
            f"{storage.escape_glob(self.path)}/{_commit_folder(name)}"
            for name in receipts
        ]
        stored_df = (
            self.spark.read.option("basePath", self.path)
            .schema(schema.add("_change", "string"))
            .parquet(*folders)
        )
        for column, values in metadata.get("rewritten", {}).items():
            stored_df = stored_df.filter(
                ~F.col(column).isin(values)
                | (F.col("commit") == int(_commit_number(receipts[-1])))
            )
        if not any(name.endswith(".upsert") for name in receipts):
            return stored_df.select(*columns)

        tombstones_df = (
            stored_df.filter("_change IS NOT NULL")
            .groupBy(*key)
            .agg(F.expr("max(commit) AS _withdrawn_at"))
        )
        joined_df = skew_join(
            stored_df.filter("_change IS DISTINCT FROM 'withdraw'"),
            tombstones_df,
            key,
            "left",
        )
        return joined_df.filter(
            "_withdrawn_at IS NULL OR commit >= _withdrawn_at"
        ).select(*columns)

    def progress(self) -> dict:
        """Return the job checkpoint saved with the latest commit."""
        receipts = self._live_receipts()
        return self._load(receipts[-1])["progress"] if receipts else {}

    def _commit(
        self,
        operation: str,
        df: DataFrame,
        schema: StructType,
        progress: dict | None,
        rewritten_partitions: Sequence[int] = (),
    ) -> None:
        # The previous write may have failed after committing but before cleaning up.
        self._set_superseded_aside()
        commit_number = 1 + max(
            (int(name.partition("=")[2]) for name in self._commit_folders()), default=0
        )
        df.write.parquet(
            f"{self.path}/commit={commit_number:09d}", partitionBy=self.partition_by
        )
        metadata = {
            "schema": schema.jsonValue(),
            "key": self.key,
            "progress": progress or self.progress(),
        }
        if rewritten_partitions:
            metadata["rewritten"] = {self.partition_by: list(rewritten_partitions)}
        storage.write_file(
            self.path,
            f"_commits/{commit_number:09d}.{operation}",
            json.dumps(metadata).encode(),
        )
        self._set_superseded_aside()

    def _set_superseded_aside(self) -> None:
        """Move the folders made obsolete by the latest commit to `_superseded`, so that readers skip them."""
        receipts = self._live_receipts()
        if not receipts:
            return
        *earlier_commits, latest_commit = map(_commit_folder, receipts)
        superseded_folders = [
            name
            for name in self._commit_folders()
            if name < latest_commit and name not in earlier_commits
        ]
        for column, values in self._load(receipts[-1]).get("rewritten", {}).items():
            for commit in earlier_commits:
                existing_names = {
                    entry.base_name
                    for entry in storage.list_folder(f"{self.path}/{commit}")
                }
                superseded_folders += (
                    f"{commit}/{name}"
                    for name in existing_names
                    & {f"{column}={value}" for value in values}
                )
        for name in superseded_folders:
            storage.move_folder(
                self.spark,
                f"{self.path}/{name}",
                f"{self.path}/_superseded/{receipts[-1]}/{name}",
            )

    def _commit_folders(self) -> list[str]:
        return [
            entry.base_name
            for entry in storage.list_folder(self.path)
            if entry.base_name.startswith("commit=")
        ]

    def _live_receipts(self) -> list[str]:
        """Return the commit marker names from the last replace onwards, oldest first."""
        names = sorted(
            entry.base_name for entry in storage.list_folder(f"{self.path}/_commits")
        )
        start = max(
            (index for index, name in enumerate(names) if name.endswith(".replace")),
            default=0,
        )
        return names[start:]

    def _load(self, receipt: str) -> dict:
        with storage.open_file(f"{self.path}/_commits/{receipt}") as stream:
            return json.loads(stream.read())


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the new snapshot, read back from storage."""
    table = StoredTable(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table.read()


def _commit_number(receipt: str) -> str:
    return receipt.partition(".")[0]


def _commit_folder(receipt: str) -> str:
    return f"commit={_commit_number(receipt)}"
