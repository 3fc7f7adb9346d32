"""Pack document pieces into training sequences using best-fit vector bin packing.

Each piece consumes three resources: tokens, one document slot, and attention cost (its squared length). Pieces are
processed in descending length order and assigned to the sequence that satisfies all three limits with the smallest
weighted residual norm (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rateio.plans.partitioning import repartition_for_fan_out
from rateio.plans.scratch import materialize
from rateio.plans.tasks import ship_package


@dataclass(frozen=True)
class Capacity:
    """Per-sequence resource limits and the weights used to score remaining capacity.

    `attention` limits the sum of squared lengths and defaults to the cost of a single full-length piece. The default
    `weights` (tokens, documents, attention) prioritise reducing padding; the other two resources break near ties.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum token count, document count and attention cost."""
        return self.tokens, self.documents, self.attention or self.tokens**2

    @property
    def longest_piece(self) -> int:
        """The length of the longest piece that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), *, shard_pieces: int = 4096
) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.

    Rows are hashed into shards of about `shard_pieces` rows. Shards are packed independently, which leaves about one
    partially filled sequence per shard. Duplicate rows are packed separately. Existing `sequence_id` and `offset`
    columns are replaced and all others are preserved. A null length is treated as 0; a length above
    `capacity.longest_piece` raises an error.
    """
    ship_package(pieces.sparkSession)
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize so that row IDs, and therefore shard assignments, are stable across task retries.
    materialized_df = materialize(indexed_df, "pieces")
    n_shards = max(math.ceil(materialized_df.count() / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        sequence_ids, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    output_schema = (
        StructType([materialized_df.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    sharded_df = repartition_for_fan_out(
        materialized_df.withColumn(
            "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards))
        ),
        "shard",
    )
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with `ids` concatenated in order and piece `doc_ids` and `lengths` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence IDs and offsets. Ties go to the lowest sequence ID."""
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence; cut them at {capacity.longest_piece}."
        )
    limits = np.array(capacity.limits, np.float64)
    scales = np.array(capacity.weights) / limits**2
    remaining = np.tile(limits[:, None], len(lengths))
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1.0, length * length])
        candidates = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            sequence_id = candidates[
                np.argmin(
                    scales @ np.square(remaining[:, candidates] - demand[:, None])
                )
            ]
        else:
            sequence_id, n_open = n_open, n_open + 1
        sequence_ids[index], offsets[index] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets
