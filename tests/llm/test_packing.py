"""Test that tokenization and sequence packing round-trip the tokenizer's token IDs exactly."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rateio.llm import recipes, tokenizing
from rateio.llm.packing import Capacity, assemble_sequences, pack_best_fit, pack_pieces
from rateio.llm.texts import TextBatch
from rateio.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 12 <|endoftext|>é ́ΟΔΟΣ",
    "a " * 2047,
    "a " * 2048,
    generate_text(0, 40_000),
]
TEXTS += [generate_text(seed, seed * 7 % 500) for seed in range(200)]


def compute_expected_chunks(
    texts: list, tokenizer_name: str, end_id: int = 0
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            chunks.append(
                (
                    doc_id,
                    start // 2048,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def group_by_sequence(packed_df) -> dict[int, list]:
    """Group rows by sequence ID in offset order, asserting that offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packed_sequences_preserve_token_ids(spark):
    packed_df = recipes.tokenize_and_pack(
        documents(spark, TEXTS, clashing="ids length offset"), with_ids=True
    )
    expected = compute_expected_chunks(TEXTS, recipes.TOKENIZER_FILE_NAME)
    sequences = group_by_sequence(packed_df)
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids)
        for sequence in sequences.values()
        for row in sequence
    )
    assert (
        max(
            sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
        )
        == 2048
    )
    assert len(sequences) <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    assert rows(assemble_sequences(packed_df), "sequence_id", "ids", "doc_ids") == [
        (
            sequence_id,
            b"".join(row.ids for row in sequence),
            [row.doc_id for row in sequence],
        )
        for sequence_id, sequence in sorted(sequences.items())
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    docs_df = documents(spark, TEXTS[:20])
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert rows(
        tokenize_pieces(docs_df, path, end_id=50256)
    ) == compute_expected_chunks(TEXTS[:20], "byte_bpe_50k.json", 50256)
    with pytest.raises(ValueError, match="word by word"):
        tokenize_pieces(docs_df, path, by_word=True)


def test_word_cache_returns_correct_ids_after_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 1024)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipes.TOKENIZER_FILE_NAME))
    cache = tokenizing._WordCache(tokenizer)
    for text in TEXTS:
        assert (
            cache.encode(TextBatch.of([text]))[0].tolist()
            == tokenizer.encode(text or "").ids
        )


def test_respects_capacity_limits_across_shards_with_duplicate_rows(spark):
    rng = random.Random(0)
    capacity = Capacity(tokens=100, documents=5, attention=3600)
    records = [(0, 1, "same")] * 300 + [
        (doc_id, rng.randint(1, 60), "other") for doc_id in range(600)
    ]
    chunks_df = spark.createDataFrame(
        records, "doc_id BIGINT, length INT, shard STRING"
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'old' AS offset"), capacity, shard_pieces=200
    )
    assert Counter(rows(packed_df, *chunks_df.columns)) == Counter(records)
    chunk_lengths = [
        np.array([row.length for row in sequence])
        for sequence in group_by_sequence(packed_df).values()
    ]
    assert np.max(
        [(lengths.sum(), len(lengths), lengths @ lengths) for lengths in chunk_lengths],
        axis=0,
    ).tolist() == [100, 5, 3600]


@settings(deadline=None)
@given(st.lists(st.integers(0, 11), max_size=40))
def test_best_fit_selects_bin_with_smallest_weighted_residual(lengths):
    capacity = Capacity(tokens=16, documents=4, attention=128, weights=(1, 0.5, 2))

    def compute_residuals(bin_lengths: list[int]) -> list[float]:
        return [
            1 - sum(bin_lengths) / 16,
            1 - len(bin_lengths) / 4,
            1 - sum(length**2 for length in bin_lengths) / 128,
        ]

    bins, expected = [], []
    for length in lengths:
        residuals = {
            bin_id: compute_residuals([*bin_lengths, length])
            for bin_id, bin_lengths in enumerate(bins)
        }
        norms = {
            bin_id: np.dot(capacity.weights, np.square(residual))
            for bin_id, residual in residuals.items()
            if min(residual) >= 0
        }
        expected.append(min(norms, key=norms.get, default=len(bins)))
        bins += [[]] * (not norms)
        bins[expected[-1]].append(length)
    assert pack_best_fit(np.array(lengths, np.int64), capacity)[0].tolist() == expected


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="cut them at 10"):
        pack_best_fit(np.array([11]), Capacity(tokens=16, attention=100))


def test_handles_null_ids_null_lengths_and_empty_input(spark):
    assert rows(recipes.tokenize_and_pack(documents(spark, []), with_ids=False)) == []
    packed_df = recipes.tokenize_and_pack(
        documents(spark, [None, None], ids=[None, None]), with_ids=False
    )
    assert rows(packed_df, "doc_id", "length", "offset") == [(None, 1, 0), (None, 1, 1)]
    assert rows(pack_pieces(spark.createDataFrame([(None,), (3,)], "length INT"))) == [
        (None, 0, 3),
        (3, 0, 0),
    ]
