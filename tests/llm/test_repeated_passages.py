"""Test repeated passage removal against a brute-force count of the windows at every byte offset."""

import random
import re
from collections import Counter

import pytest

from rateio.llm.repeated_passages import remove_repeated_passages
from rateio.llm.suffix_sample import WindowGeometry, sample_suffixes
from rateio.llm.texts import TextBatch
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_repeated_passages(texts: list, length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    expected = []
    for doc_id, text in enumerate(encoded_texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                retained_bytes,
            )
        )
    return expected


def make_overlapping_texts(length: int) -> list[str]:
    """Generate texts that share substrings slightly shorter and longer than `length`, including periodic ones."""
    rng = random.Random(length)

    def random_text(size: int, alphabet: str = "abcdefgh é") -> str:
        return "".join(rng.choices(alphabet, k=size))

    texts = []
    for size in [length - 1, length, length + 1] * 8:
        shared = random_text(size, "abc ")
        texts += [
            f"{random_text(rng.choice([0, 1, length]))}{delimiter}{shared}{delimiter}{random_text(length // 2)}"
            for delimiter in "<>"
        ]
    for size in (length - 1, length):
        shared = random_text(size, "abc ")
        texts += [shared, f"{shared}!", f"?{shared}"]
    for period in (1, 2, 7, length // 4, length // 4 + 1, length // 2):
        for size in (length + period - 1, length + period, 6 * length):
            pattern = chr(ord("A") + len(texts) % 26) + random_text(period - 1, "xyz")
            texts += [
                random_text(30) + (pattern * size)[:size] + random_text(30),
                f"({(pattern * size)[1 : length + size % 2]})",
            ]
    sources = [random_text(4 * length, alphabet) for alphabet in ("ab", "abcdefgh é👍")]
    for _ in range(25):
        slice_starts = [
            (rng.choice(sources), rng.randrange(3 * length)) for _ in range(2)
        ]
        texts.append(
            random_text(2).join(
                source[start : start + rng.randint(length // 2, length + 9)]
                for source, start in slice_starts
            )
        )
    return texts


@pytest.mark.parametrize("length", [16, 50, 400])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length):
    long_text = generate_text(1, 30_000)
    texts = [
        *make_overlapping_texts(length),
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:9000] + "edit" + long_text[9001:20_000],
        *[generate_text(2, 200)] * 3,
    ]
    docs_df = documents(spark, texts, clashing="removed text_key rank first left")
    assert rows(
        remove_repeated_passages(docs_df, length)
    ) == brute_force_repeated_passages(texts, length)


def test_duplicate_rows_count_as_repeats_regardless_of_doc_id(spark):
    texts = [
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(3, 200),
        "short",
        "short",
    ]
    result_df = remove_repeated_passages(
        documents(spark, texts, ids=[1, 1, 1, None, 2, 2])
    )
    assert Counter(rows(result_df, "doc_id", "kept")) == Counter(
        [
            (1, b""),
            (1, b""),
            (1, texts[2].encode()),
            (None, texts[3].encode()),
            (2, b"short"),
            (2, b"short"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 20_000), "a" * 100_000, "again " * 20_000],
    ids=["prose", "letter", "word"],
)
def test_suffix_sample_is_sparse_even_for_periodic_text(text):
    n_sampled = sum(
        len(sample.owner)
        for sample in sample_suffixes(TextBatch.of([text]), WindowGeometry(400))
    )
    assert n_sampled < len(text) / 40
