"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rateio.llm import near_duplicates
from rateio.llm.min_max_hash import (
    Similarity,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from rateio.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rateio.llm.texts import TextBatch
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    invented_word,
    generate_text,
    words,
)


def brute_force_duplicate_groups(texts: list, shingle_size: int) -> list[tuple]:
    tokenized = [words(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
            if tokens
        }
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 9 * n_shared >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right])
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def make_word_sequence(start: int, count: int) -> str:
    return " ".join(map(invented_word, range(start, start + count)))


def make_near_duplicate_texts(shingle_size: int) -> list[str]:
    """Generate overlap chains, edited copies and shared-prefix texts, above and below the similarity threshold."""
    rng = random.Random(shingle_size)
    texts = [
        make_word_sequence(1000 + 9 * step + 30 * (step > 14), 100)
        for step in range(30)
    ]
    for start, n_shingles in ((3000, 80), (3000, 100), (4000, 79), (4000, 100)):
        texts.append(make_word_sequence(start, n_shingles + shingle_size - 1))
    for i in range(120):
        edited = make_word_sequence(5000, 150).split()
        for position in rng.sample(
            range(0, 150, 6), rng.randint(8, 24) // shingle_size + 2
        ):
            edited[position] = "edit"
        unique_suffix = make_word_sequence(10_000 + 100 * i, rng.randint(8, 30))
        texts += [" ".join(edited), f"{make_word_sequence(7000, 100)} {unique_suffix}"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "crowded"), [(2, near_duplicates.CROWDED_BUCKET), (5, 2)]
)
def test_groups_match_brute_force(spark, monkeypatch, size, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", crowded)
    long_text = generate_text(1, 60_000)
    texts = [
        *make_near_duplicate_texts(size),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "a a",
        "a\tA a",
        "a b",
        "b a",
        "É",
        "é",
        long_text,
        long_text[900:],
    ]
    docs_df = documents(spark, texts, clashing="digest node kept component buckets")
    assert rows(
        group_near_duplicates(docs_df, Similarity(shingle_words=size))
    ) == brute_force_duplicate_groups(texts, size)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    texts = [
        text,
        text,
        f"{text} more",
        text,
        generate_text(2, 300),
        generate_text(3, 300),
        None,
        None,
    ]
    docs_df = documents(
        spark, texts, ids=[5, 5, 6, None, 6, None, 8, 9], clashing="key row kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, texts[5]),
        (5, text),
        (6, texts[4]),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []


def make_shingle_set_pairs(n_pairs: int, n_shared: int, n_own: int):
    set_size = n_shared + n_own
    texts = [
        make_word_sequence(100 * pair + offset, set_size)
        for pair in range(n_pairs)
        for offset in (0, n_own)
    ]
    return build_shingle_sets(TextBatch.of(texts), 1)


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    signatures = compute_signatures(
        make_shingle_set_pairs(4000, n_shared=2, n_own=1), 16
    ).reshape(32, -1)
    estimates = (signatures[:, 0::2] == signatures[:, 1::2]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 32


def test_pairs_at_threshold_have_expected_band_collision_rate():
    keys = compute_band_keys(
        make_shingle_set_pairs(3000, n_shared=40, n_own=5), Similarity()
    )
    collisions = keys[0::2] == keys[1::2]
    assert np.mean(collisions) == pytest.approx(0.8**6, abs=0.01)
    assert collisions.any(axis=1).all()
