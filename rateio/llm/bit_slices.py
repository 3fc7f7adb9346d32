"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

Each index block stores one bitmap over its rows per bit of each quantised component. Query scores are summed with AND,
OR and XOR on whole bitmaps, and the top k rows are selected by scanning the sum from its most significant slice down.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateio.llm.arrays import concat_ranges
from rateio.plans.scratch import materialize
from rateio.plans.tasks import ship_package

_INDEX_SCHEMA = "ids ARRAY<BIGINT>, lowest ARRAY<BIGINT>, n_bits BIGINT, slices BINARY"
_QUERY_BATCH_SIZE = 256


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component x of `embedding` to floor(scale * x), and return `vec_id` and `vector`.

    A row is dropped if its id or embedding is null, a component is null or not finite, or the vector's squared norm
    would overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + F.pow(F.abs(component) + 1, 2)
    )
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Index quantised `vectors` without a shuffle, producing one row per block of at most `block_rows` vectors.

    Each block stores its `ids` in ascending order, the per-component minimum (`lowest`), and `n_bits` bitmaps per
    component (`slices`) that encode the deltas from that minimum.
    """
    ship_package(vectors.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                values = _to_matrix(block["vector"])
                minima = values.min(axis=0)
                deltas = np.ascontiguousarray((values - minima).T)
                n_bits = max(int(deltas.max(initial=0)).bit_length(), 1)
                slices = np.stack(
                    [_pack_bitmaps(deltas >> bit & 1) for bit in range(n_bits)], axis=1
                )
                ids = block["vec_id"].to_numpy()
                packed = slices.tobytes()
                yield pa.record_batch(
                    {
                        "ids": [ids],
                        "lowest": [minima],
                        "n_bits": [n_bits],
                        "slices": [packed],
                    }
                )

    return materialize(
        vectors.select("vec_id", "vector").mapInArrow(build_blocks, _INDEX_SCHEMA),
        "bit-slices",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, *, group_values: int = 1 << 20
) -> DataFrame:
    """Return the top `k` inner products per quantised query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Rows with the query's own id are excluded, and ties are broken by ascending id. Shorter vectors are zero-padded.
    Index rows are not deduplicated; queries are deduplicated by id, keeping the greatest vector.

    Each tile pairs a query group with an index stripe, so neither side is broadcast or fully loaded into memory. A task
    holds one group of up to roughly `group_values` values, streams through the stripe, and emits `k` rows per query.
    """
    spark = index.sparkSession
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries"
    )
    n_values = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    n_blocks = index.count() or 1
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # The index is shuffled once per group, so use only enough groups to fit in memory or occupy idle cores.
    n_groups = max(
        math.ceil(n_values / group_values),
        spark.sparkContext.defaultParallelism // n_blocks,
    )
    n_stripes = min(n_blocks, math.ceil(4 * n_tasks / n_groups))
    query_groups = (
        queries.groupBy(_hash_bucket(F.col("vec_id"), n_groups).alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .withColumn("stripe", _explode_range(n_stripes))
    )
    stripes = index.withColumn(
        "stripe", _hash_bucket(F.col("ids"), n_stripes)
    ).withColumn("group", _explode_range(n_groups))
    tiles = (
        query_groups.unionByName(stripes, allowMissingColumns=True)
        .repartition(min(n_tasks, n_stripes * n_groups), "stripe", "group")
        .sortWithinPartitions("stripe", "group", F.isnull("queries"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, tile in itertools.groupby(
            rows, lambda row: (row["stripe"].as_py(), row["group"].as_py())
        ):
            if (group := next(tile)["queries"]).is_valid:
                yield pa.record_batch(
                    list(_search_tile(tile, group.values, k)),
                    ["query_id", "vec_id", "score"],
                )

    candidates = tiles.mapInArrow(
        search_partition, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_bucket(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_tile(
    blocks: Iterator[pa.StructScalar], queries: pa.StructArray, k: int
) -> np.ndarray:
    """Return the top `k` matches per query across all blocks, as three rows: query ids, vector ids and scores."""
    batches = [
        queries.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    top_k = [np.empty((3, 0), np.int64)] * len(batches)
    for block in blocks:
        top_k = [
            _keep_top_k(np.hstack((matches, _search_block(block, batch, k))), k)
            for batch, matches in zip(batches, top_k)
        ]
    return np.hstack(top_k)


def _keep_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores = matches
    order = np.lexsort((ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return matches[:, order[ranks < k]]


def _search_block(
    block: pa.StructScalar, queries: pa.StructArray, k: int
) -> np.ndarray:
    ids = block["ids"].values.to_numpy()
    minima = block["lowest"].values.to_numpy()
    n_bits = block["n_bits"].as_py()
    slices = np.frombuffer(block["slices"].as_buffer(), np.uint64).reshape(
        len(minima), n_bits, -(-len(ids) // 64)
    )
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_matrix(queries.field("vector"), len(minima))[:, : len(minima)]

    # Negative weights use the complemented slices, which encode the distance from the maximum representable value.
    slices_and_complements = np.concatenate((slices, ~slices))
    magnitudes = np.maximum(np.concatenate((weights, -weights), axis=1), 0)
    base_scores = (
        weights * np.where(weights < 0, minima + (1 << n_bits) - 1, minima)
    ).sum(axis=1)
    width = n_bits + int(magnitudes.sum(axis=1).max()).bit_length()
    sums = _ripple_carry_add(
        *np.stack(
            [_weighted_sum(slices_and_complements, row, width) for row in magnitudes],
            axis=2,
        )
    )

    query_idx, row_idx = _select_top_k_rows(
        sums, _pack_bitmaps(ids != query_ids[:, None]), k
    )
    bits = sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(
        np.uint64
    ) & np.uint64(1)
    scores = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(axis=0).view(
        np.int64
    ) + base_scores[query_idx]
    return np.stack((query_ids[query_idx], ids[row_idx], scores))


def _weighted_sum(slices: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Return the weighted sum of the components in carry-save form: two bit-sliced addends of `width` slices.

    Each set bit of a weight contributes a shifted copy of its component. Carry-save adders reduce three terms to two.
    """
    _, n_bits, n_words = slices.shape
    components, shifts = np.nonzero(weights[:, None] >> np.arange(width - n_bits) & 1)
    terms = np.zeros((max(len(shifts), 2), width, n_words), np.uint64)
    terms[np.arange(len(shifts))[:, None], shifts[:, None] + np.arange(n_bits)] = (
        slices[components]
    )
    while n_triples := len(terms) // 3:
        first, second, third = terms[-3 * n_triples :].reshape(
            3, n_triples, width, n_words
        )
        carry = first & second
        first ^= second
        carry |= first & third
        first ^= third
        second[:, 0], second[:, 1:] = 0, carry[:, :-1]
        terms = terms[:-n_triples]
    return terms.copy()


def _ripple_carry_add(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with ripple carry. The first axis runs from least to most significant slice."""
    total = np.empty_like(first)
    carry = np.zeros_like(first[0])
    for bit, (a, b) in enumerate(zip(first, second)):
        total[bit] = a ^ b ^ carry
        carry = a & b | carry & (a ^ b)
    return total


def _select_top_k_rows(
    sums: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top `k` candidates.

    The scan starts at the most significant slice, tracking rows `selected` for the top k and rows still `tied` at the
    cutoff. Rows tied at the end have equal scores and fill the remaining slots in id order.
    """
    selected, tied = np.zeros_like(candidate_mask), candidate_mask
    for bitmap in sums[::-1]:
        higher = tied & bitmap
        within_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | higher, selected)
        tied = np.where(within_k, tied & ~bitmap, higher)
    selected, tied = (
        np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little").view(bool)
        for mask in (selected, tied)
    )
    n_remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining)
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into zero-padded 64-bit words."""
    padded = np.pad(flags.astype(bool), ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _to_matrix(vectors: pa.ListArray, min_columns: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_columns)), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
