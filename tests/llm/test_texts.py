"""Test word tokenization and hashing against a pure Python tokenizer."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rateio.llm.sampling import bounded_sample
from rateio.llm.texts import TextBatch, iter_text_batches
from tests.helpers import rows
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é \n\x0b\x1c", max_size=40), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    ngrams = TextBatch.of(texts).lower().words().ngrams(n)
    expected = [
        list(zip(*(words(text, lower=True)[offset:] for offset in range(n))))
        for text in texts
    ]
    assert ngrams.counts.tolist() == [len(text_ngrams) for text_ngrams in expected]
    pairs = set(
        zip(
            ngrams.hashes.tolist(),
            (ngram for text_ngrams in expected for ngram in text_ngrams),
        )
    )
    assert (
        len(pairs)
        == len({ngram_hash for ngram_hash, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    texts = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TextBatch.of(texts).words().hashes)) == 100


@given(TEXTS, st.integers(1, 50))
def test_batching_keeps_every_text_intact(texts, batch_bytes):
    batches = iter_text_batches(
        pa.array(["skipped", *texts], pa.string())[1:], batch_bytes
    )
    assert [
        batch.text(index) for _, batch in batches for index in range(len(batch))
    ] == [text or "" for text in texts]


def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, numPartitions=n_partitions), 40))
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 40
    assert bounded_sample(spark.range(5), 40).count() == 5
