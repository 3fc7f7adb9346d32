"""Count all n-grams in a corpus, without pruning, into the sorted hash arrays used by a Kneser-Ney model.

| table        | key     | counts                                                                                |
| `words`      | word    | occurrences                                                                           |
| `grams-N`    | n-gram  | occurrences at the highest order; otherwise the number of distinct preceding words    |
| `contexts-N` | context | the sum of its n-grams' counts, and how many of those counts are 1, 2, and 3 or more  |

N-grams are pre-aggregated per batch, shuffled by n-gram hash and aggregated again. Their contexts are then
pre-aggregated per shard and shuffled too, so frequent words and contexts do not cause skew. Records are shuffled as one
packed array per shard. Contexts are partitioned across passes, so only a subset of the records is on disk at a time.

A record holds an n-gram and its preceding word, which together form an n-gram of the next order. Above order 2, the
highest order is therefore counted from the records of the order below. Unigram records also produce `words`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.llm.arrays import (
    to_binary_array,
    combine,
    lengths_to_offsets,
    find_run_starts,
    mix64,
)
from rateio.llm.hash_arrays import HashArrays, group_by_shard, write_shard
from rateio.llm.steps import short_lived_shuffles
from rateio.llm.texts import TextBatch, Tokens, map_texts

START, END = mix64(np.array([1, 2], np.uint64))

_BATCH_BYTES = 1 << 21
_RECORD_COLUMNS = ["context", "word", "before", "count"]
_RECORD_SCHEMA = (
    "n INT, shard INT, context BINARY, word BINARY, before BINARY, count BINARY"
)
_CONTEXT_SUM_DTYPES = {
    "total": np.int64,
    "once": np.uint32,
    "twice": np.uint32,
    "more": np.uint32,
}
_CONTEXT_SUM_SCHEMA = "n INT, shard INT, context BINARY, total BINARY, once BINARY, twice BINARY, more BINARY"


@dataclass(frozen=True)
class NgramCounts:
    """Storage layout of the count tables for orders 1 to `order`. Order 0 denotes raw word counts.

    With `by_suffix`, each highest-order n-gram is stored in the shard of its suffix (all words but the first). Its
    context key is then `gram_keys` of the suffix's context and that first word, so both are processed in the same pass.
    """

    folder: str
    order: int
    n_passes: int
    n_shards: int
    by_suffix: bool = False

    def lies_with_suffix(self, n: int) -> bool:
        """Return whether n-grams of order `n` are stored in the same shards as their suffixes."""
        return self.by_suffix and n == self.order

    def grams(self, n: int) -> HashArrays:
        """Open the n-gram table for order `n`."""
        return HashArrays.open(self.grams_folder(n), self.n_shards)

    def contexts(self, n: int) -> HashArrays:
        """Open the context table for order `n`, which must be greater than 1."""
        return HashArrays.open(self.contexts_folder(n), self.n_shards, width=4)

    def grams_folder(self, n: int) -> str:
        """Return the directory of the `grams` table."""
        return f"{self.folder}/grams-{n}" if n else f"{self.folder}/words"

    def contexts_folder(self, n: int) -> str:
        """Return the directory of the `contexts` table."""
        return f"{self.folder}/contexts-{n}"

    def gram_keys(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Hash n-grams, keeping the context's pass bits as the low bits so that each pass writes its own shards."""
        return combine(contexts, words) & ~self.pass_bits | contexts & self.pass_bits

    @property
    def pass_bits(self) -> np.uint64:
        """The bit mask that assigns a hash to a pass."""
        return np.uint64(self.n_passes - 1)


class Histories:
    """A batch's tokens (lowercase words plus one `END` per text) and the history preceding each token.

    `earlier[k]` is the token k positions back, or `START`. `contexts[n]` is the hash of the preceding n - 1 tokens.
    """

    def __init__(self, batch: TextBatch, order: int):
        words = batch.lower().words()
        self.tokens = Tokens(
            np.insert(words.hashes, words.offsets[1:], END),
            lengths_to_offsets(words.counts + 1),
        )
        self.earlier = [self.tokens.hashes]
        self.contexts = {}
        for n in range(2, order + 1):
            lagged = np.roll(self.earlier[-1], 1)
            lagged[self.tokens.offsets[:-1]] = START
            self.earlier.append(lagged)
            self.contexts[n] = (
                combine(self.contexts[n - 1], lagged) if n > 2 else lagged
            )


def count_ngrams(docs: DataFrame, tables: NgramCounts) -> None:
    """Count the n-grams in the `text` column and write them to `tables`."""
    with short_lived_shuffles(docs.sparkSession):
        for pass_index in range(tables.n_passes):
            _run_count_pass(docs.select("text"), tables, pass_index)


def _run_count_pass(texts: DataFrame, tables: NgramCounts, number: int) -> None:
    def emit_records(
        batches: Iterator[tuple[pa.RecordBatch, TextBatch]],
    ) -> Iterator[list]:
        for _, batch in batches:
            histories = Histories(batch, tables.order)
            for n in range(1, tables.order + 1):
                if not tables.lies_with_suffix(n):
                    yield _build_ngram_records(histories, n, tables, number)

    def write_ngrams(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n, shard, _ = (part.as_py() for part in key)
        keys, contexts, words, prev_words, counts = _merge_shard_batches(
            n, tables, batches
        )
        if n == 1:
            yield from _write_ngram_shard(0, shard, tables, keys, contexts, counts)
        yield from _write_ngram_shard(
            n,
            shard,
            tables,
            keys,
            contexts,
            _is_first_occurrence(keys, prev_words) if n < tables.order else counts,
        )
        if tables.lies_with_suffix(n + 1):
            contexts = tables.gram_keys(contexts, prev_words)
            keys = tables.gram_keys(contexts, words)
            del words, prev_words
            yield from _write_ngram_shard(n + 1, shard, tables, keys, contexts, counts)

    def write_contexts(key: tuple, partials: pa.Table) -> pa.Table:
        n, shard = (part.as_py() for part in key)
        partial_sums = (
            _unpack_column(partials[name], dtype)
            for name, dtype in _CONTEXT_SUM_DTYPES.items()
        )
        contexts, sums = _sum_by_key(
            _unpack_column(partials["context"], np.uint64), partial_sums
        )
        sums = np.stack(sums, axis=1)
        write_shard(tables.contexts_folder(n), shard, contexts, sums)
        return pa.table({"shard": [shard]})

    # Use one task per shard and order: hash partitioning would put several of these few, large groups in the same task.
    n_orders = tables.order - 1 if tables.by_suffix else tables.order
    (
        map_texts(texts, emit_records, _RECORD_SCHEMA, _BATCH_BYTES)
        .withColumn(
            "task",
            F.expr(f"CAST(shard DIV {tables.n_passes} * {n_orders} + n - 1 AS INT)"),
        )
        .repartitionById(tables.n_shards // tables.n_passes * n_orders, "task")
        .groupBy("n", "shard", "task")
        .applyInArrow(write_ngrams, _CONTEXT_SUM_SCHEMA)
        .groupBy("n", "shard")
        .applyInArrow(write_contexts, "shard BIGINT")
        .write.format("noop")
        .save(mode="append")
    )


def _build_ngram_records(
    histories: Histories, n: int, tables: NgramCounts, number: int
) -> list:
    """Build the order-`n` records for pass `number`: an n-gram, its preceding word (`before`) and their `count`.

    A unigram is stored in `context`, with `word` set to 0. `before` is 0 at the highest order, and is truncated to
    32 bits unless it is needed to build a higher-order n-gram.
    """
    contexts = histories.contexts.get(n, histories.tokens.hashes)
    indices = np.flatnonzero(contexts & tables.pass_bits == number)
    words = (
        histories.tokens.hashes[indices] if n > 1 else np.zeros(len(indices), np.uint64)
    )
    prev_words = (
        histories.earlier[n][indices]
        if n < tables.order
        else np.zeros(len(indices), np.uint64)
    )
    prev_words = (
        prev_words if tables.lies_with_suffix(n + 1) else _upper_32_bits(prev_words)
    )
    keys, contexts, words, prev_words, counts = _aggregate_records(
        n, tables, contexts[indices], words, prev_words, np.ones(len(indices))
    )
    return _pack_by_shard(
        n,
        keys,
        tables,
        contexts,
        words,
        prev_words,
        counts.astype(np.uint32),
        sort_by=contexts,
    )


def _upper_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each hash, used to distinguish the words preceding an n-gram."""
    return (
        hashes
        if hashes.dtype == np.uint32
        else (hashes >> np.uint64(32)).astype(np.uint32)
    )


def _is_first_occurrence(keys: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
    """Return a mask of the first record for each distinct (n-gram, preceding word) pair."""
    return ~pd.Index(combine(keys, _upper_32_bits(prev_words))).duplicated()


def _merge_shard_batches(
    n: int, tables: NgramCounts, batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Aggregate a shard's batches incrementally and return the n-gram keys followed by the record columns."""
    dtypes = (
        np.uint64,
        np.uint64,
        np.uint64 if tables.lies_with_suffix(n + 1) else np.uint32,
        np.uint32,
    )
    columns = [np.empty(0, dtype) for dtype in dtypes]
    for batch in batches:
        batch_columns = (
            _unpack_column(batch[name], dtype)
            for name, dtype in zip(_RECORD_COLUMNS, dtypes)
        )
        columns = [np.concatenate(pair) for pair in zip(columns, batch_columns)]
        keys, *columns = _aggregate_records(n, tables, *columns)
    return keys, *columns


def _aggregate_records(
    n: int,
    tables: NgramCounts,
    contexts: np.ndarray,
    words: np.ndarray,
    prev_words: np.ndarray,
    counts: np.ndarray,
) -> tuple:
    """Sum counts by n-gram and preceding word, and return the n-gram keys followed by the record columns."""
    keys = tables.gram_keys(contexts, words) if n > 1 else contexts
    codes = pd.factorize(combine(keys, prev_words))[0]
    counts = np.bincount(codes, counts).astype(np.int64)
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    del codes
    return (
        keys[unique_indices],
        contexts[unique_indices],
        words[unique_indices],
        prev_words[unique_indices],
        counts,
    )


def _write_ngram_shard(
    n: int,
    shard: int,
    tables: NgramCounts,
    keys: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum `counts` by key, write the shard for order `n`, and yield partial sums for its contexts."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
    order = order[starts]
    del starts
    write_shard(
        tables.grams_folder(n),
        shard,
        keys[order],
        counts[:, None],
        np.uint32 if n > 1 else np.uint64,
    )
    if n > 1:
        contexts, sums = _sum_by_key(
            contexts[order], [counts, counts == 1, counts == 2, counts > 2]
        )
        sums = [
            column.astype(dtype, copy=False)
            for column, dtype in zip(sums, _CONTEXT_SUM_DTYPES.values())
        ]
        packed = _pack_by_shard(n, contexts, tables, contexts, *sums, sort_by=sums[0])
        yield pa.record_batch(packed, ["n", "shard", "context", *_CONTEXT_SUM_DTYPES])


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys in ascending order and the per-key sums of each column."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], [
        np.add.reduceat(column[order], starts, dtype=np.int64) for column in columns
    ]


def _pack_by_shard(
    n: int,
    keys: np.ndarray,
    tables: NgramCounts,
    *columns: np.ndarray,
    sort_by: np.ndarray,
) -> list:
    """Pack the columns into binary arrays, with one row for each shard that `keys` map to.

    Values within a shard are ordered by `sort_by`, a column with many repeated values, to improve shuffle compression.
    """
    sort_indices = np.argsort(sort_by)
    order, shards, offsets = group_by_shard(keys[sort_indices], tables.n_shards)
    order = sort_indices[order]
    packed = (to_binary_array(column[order], offsets) for column in columns)
    return [np.full(len(shards), n, np.int32), shards, *packed]


def _unpack_column(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)
