"""Base classes for streaming jobs, providing checkpointing and exactly-once table writes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rateio.plans.scratch import materialize, scratch_scope
from rateio.sinks.tables import StoredTable

_COMMITS_BEFORE_COMPACTION = 24


class BatchTable(StoredTable):
    """A stored table that tracks its last committed batch ID, since Spark may replay that batch after a restart."""

    def lacks(self, batch_id: int) -> bool:
        """Return True if the batch has not been committed yet."""
        return self.progress().get("batch_id", -1) < batch_id

    def append_batch(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` unless this batch has already been committed."""
        if self.lacks(batch_id):
            self.append(df, {"batch_id": batch_id})
            # The table is append-only, so compact it less often as it grows.
            self.compact(
                beyond=max(
                    _COMMITS_BEFORE_COMPACTION,
                    math.isqrt(_COMMITS_BEFORE_COMPACTION * batch_id),
                )
            )

    def upsert_batch(
        self, batch_id: int, df: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        """Upsert `df` unless this batch has already been committed."""
        if self.lacks(batch_id):
            self.upsert(df, outdated, {"batch_id": batch_id})
            self.compact(beyond=_COMMITS_BEFORE_COMPACTION)


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> BatchTable:
        """Return the named table in the job's output folder."""
        return BatchTable(
            self.spark, f"{self.output}/{name}", key, schema, partition_by
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with any state held in Spark's state store."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query. `trigger_options` are passed to Spark, e.g. `processingTime="1 minute"`."""
        prepared_stream = self.prepare(stream)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Materialize a prepared batch so its stateful operators run exactly once, however often it is read.
                self.apply(
                    (
                        batch
                        if prepared_stream is stream
                        else materialize(batch, "batch", self.spark)
                    ),
                    batch_id,
                )

        writer = prepared_stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
