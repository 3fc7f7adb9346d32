"""Tokenize documents and split the token ids into pieces."""

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rateio.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from rateio.llm.texts import TextBatch, map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 24
_SPACING_PROBE = "One  two,\tthree's\n\n4 five. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    piece_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `piece_tokens` (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids` (little-endian uint32).
    Null or empty text yields one piece containing only `end_id`. Duplicate rows yield duplicate pieces, and other
    columns are ignored.

    Set `by_word` for a tokenizer that discards whitespace and encodes words independently. It produces the same ids
    several times faster, since each worker then encodes a word only on a cache miss.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _ignores_spacing(_load_tokenizer(definition)):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word."
        )
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(
        batches: Iterator[tuple[pa.RecordBatch, TextBatch]],
    ) -> Iterator[tuple]:
        encode = (
            _get_word_cache(definition_bc.value).encode
            if by_word
            else functools.partial(_encode, _load_tokenizer(definition_bc.value))
        )
        for record_batch, batch in batches:
            ids, offsets = encode(batch)
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // piece_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            start = piece_idx * piece_tokens
            length = np.minimum(sizes[doc_idx] - start, piece_tokens)
            yield record_batch["doc_id"].take(
                doc_idx
            ), piece_idx, start, length, to_binary_array(
                ids, lengths_to_offsets(length)
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_texts(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize_partition, schema
    )


class _WordCache:
    """Direct-mapped cache of token ids, keyed by word hash. Cleared once it holds more than half of `_CACHE_IDS`."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.slots = np.zeros(
            _CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.ids = np.zeros(_CACHE_IDS, TOKEN_ID_DTYPE)
        self.used = 0

    def encode(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self.used > _CACHE_IDS // 2:
            self.slots[:], self.used = 0, 0
        starts, ends = find_true_runs(~batch.is_space())
        words = batch.tokens(starts, ends)
        entries = self.slots.take(self._slot(words.hashes))
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        if len(misses):
            hashes, first, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            data = batch.data.tobytes()
            bounds = zip(starts[misses[first]].tolist(), ends[misses[first]].tolist())
            uncached_words = [
                data[start:end].decode(errors="replace") for start, end in bounds
            ]
            entries[misses] = self._learn(hashes, uncached_words)[inverse]
        return (
            self.ids[concat_ranges(entries["start"], entries["length"])],
            lengths_to_offsets(entries["length"])[words.offsets],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        offsets = self.used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1])
        self.ids[self.used : offsets[-1]] = encoding.ids
        self.used = offsets[-1]
        entries = np.empty(len(words), self.slots.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            hashes,
            offsets[:-1],
            lengths,
        )
        self.slots[self._slot(hashes)] = entries
        return entries

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.slots) - 1)).view(np.int64)


def _encode(tokenizer: Tokenizer, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode(batch.text(index), add_special_tokens=False)
        for index in range(len(batch))
    )
    ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate(ids), lengths_to_offsets(
        np.array([len(token_ids) for token_ids in ids])
    )


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    by_word = tokenizer.encode(
        _SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
    )
    return by_word.ids == tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    return _WordCache(_load_tokenizer(definition))
