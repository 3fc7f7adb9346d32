"""Vectorized text processing with NumPy inside Spark tasks, in size-limited batches of whole texts.

Words, lines and n-grams are represented by 64-bit hashes of their bytes. A task's memory usage is a small multiple of
`BATCH_BYTES` or of its longest text, whichever is larger.
"""

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateio.llm.arrays import (
    combine,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    find_true_runs,
)
from rateio.plans.tasks import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 1 << 20

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts. The tokens of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, n: int) -> "Tokens":
        """Return all n-grams that do not cross a text boundary."""
        counts = np.maximum(self.counts - n + 1, 0)
        size = max(len(self.hashes) - n + 1, 0)
        hashes = functools.reduce(
            combine, (self.hashes[shift : shift + size] for shift in range(n))
        )
        return Tokens(
            hashes[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token `values` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))


@dataclass(frozen=True)
class TextBatch:
    """Texts packed into one array of UTF-8 bytes. Text `i` starts at `offsets[i]` and is followed by a newline."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str | None]) -> "TextBatch":
        """Build a batch from `texts`, treating nulls as empty strings."""
        binary = pa.large_binary()
        texts = (
            (pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
            .cast(binary)
            .fill_null(b"")
        )
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar(b"", binary), pa.scalar(b"\n", binary)
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, index: int) -> str:
        """Decode the text at `index`."""
        return (
            self.data[self.offsets[index] : self.offsets[index + 1] - 1]
            .tobytes()
            .decode(errors="replace")
        )

    def lower(self) -> "TextBatch":
        """Return a copy with ASCII letters lowercased."""
        return replace(
            self,
            data=self.data | (self.is_between("A", "Z").view(np.uint8) * np.uint8(32)),
        )

    def is_between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes between `first` and `last`, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_any(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return functools.reduce(
            np.logical_or, (self.data == code for code in characters.encode())
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return self.is_between("\t", "\r") | self.is_any(" ")

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
        return (
            self.is_between("a", "z")
            | self.is_between("A", "Z")
            | self.is_between("0", "9")
            | (self.data > 127)
        )

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.is_between("\x80", "\xbf")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> Tokens:
        """Tokenize on whitespace, equivalent to matching `WORD_PATTERN`."""
        return self.tokens(*find_true_runs(~self.is_space()))

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Build tokens from byte ranges, which must be in ascending order."""
        return Tokens(self.hash(starts, ends), np.searchsorted(starts, self.offsets))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        lengths = ends - starts
        hashes = mix64(self.octets[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        blocks = self.octets[np.repeat(starts[long_idx], n_tail_blocks) + block_offsets]
        blocks &= _BYTE_PREFIX_MASKS[
            np.minimum(np.repeat(lengths[long_idx], n_tail_blocks) - block_offsets, 8)
        ]
        hashes[long_idx] += np.add.reduceat(
            combine(block_offsets.view(np.uint64), blocks),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return combine(lengths.view(np.uint64), hashes)

    @functools.cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) pairs of about `batch_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    batch_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // batch_bytes)
    for start, end in pairwise([*batch_starts.tolist(), len(texts)]):
        yield slice(start, end), TextBatch.of(texts[start:end])


def make_text_udf(
    spark: SparkSession,
    function: Callable[[TextBatch], Iterable],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps text to a struct of `fields`. `function` must return one array per field."""
    ship_package(spark)
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(list(function(batch)), schema=arrow_schema)
            for _, batch in iter_text_batches(texts, batch_bytes)
        ]
        return pa.chunked_array(
            [chunk.to_struct_array() for chunk in chunks], pa.struct(arrow_schema)
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_texts, spark_schema).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def map_texts(
    rows: DataFrame,
    function: Callable[
        [Iterator[tuple[pa.RecordBatch, TextBatch]]], Iterable[Iterable]
    ],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through `function`, which maps (record batch, `text` batch) pairs to arrays for `fields`."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = (
            (records[row_slice], batch)
            for records in partition
            for row_slice, batch in iter_text_batches(records["text"], batch_bytes)
        )
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)
