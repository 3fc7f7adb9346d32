"""Quality filtering based on the likelihood ratio between trusted documents and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A fixed threshold is used instead of resampling. No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.llm.arrays import combine, concat_ranges, find_run_starts, find_true_runs
from rateio.llm.sampling import bounded_sample
from rateio.llm.texts import (
    TextBatch,
    Tokens,
    map_texts,
    make_text_udf,
    with_struct_fields,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_QUALITY_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,"
    " base_failed BOOLEAN, kept BOOLEAN, log_ratio DOUBLE"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A text that is equally likely under both models has a `log_ratio` of 0. The default rejects texts whose n-grams are
    on average about 20% less likely in the trusted documents than in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    n_buckets: int = 1 << 17,
    pseudo_count: float = 4.0,
    max_trusted: int = 1_000_000,
) -> np.ndarray:
    """Compute the natural log of the trusted-to-raw probability ratio for each hash bucket.

    The raw model uses all `docs`; the trusted model uses those whose `doc_id` is in `trusted_ids`. To bound the
    broadcast size, trusted IDs are deterministically sampled down to at most `max_trusted`. `pseudo_count` is added to
    each trusted count and proportionally to each raw count, so rare n-grams are neutral at any corpus size.
    With no trusted text, all log ratios are 0.
    """
    trusted_sample_df = bounded_sample(
        trusted_ids.select("doc_id").distinct(), max_trusted
    ).withColumn("trusted", F.lit(True))
    flagged_df = docs.select("doc_id", "text").join(
        F.broadcast(trusted_sample_df), "doc_id", "left"
    )

    def count_ngrams(
        batches: Iterator[tuple[pa.RecordBatch, TextBatch]],
    ) -> Iterator[tuple]:
        raw_counts, trusted_counts = np.zeros((2, n_buckets), np.int64)
        for rows, batch in batches:
            is_trusted = rows["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for ngrams, buckets in _extract_features(batch, n_buckets):
                raw_counts += np.bincount(buckets, minlength=n_buckets)
                trusted_counts += np.bincount(
                    buckets[np.repeat(is_trusted, ngrams.counts)], minlength=n_buckets
                )
        nonempty_buckets = np.flatnonzero(raw_counts)
        yield nonempty_buckets, raw_counts[nonempty_buckets], trusted_counts[
            nonempty_buckets
        ]

    counts = (
        map_texts(
            flagged_df.select("text", "trusted"),
            count_ngrams,
            "bucket BIGINT, raw BIGINT, target BIGINT",
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw_counts, trusted_counts = (
        column.to_numpy() for column in counts.columns
    )
    log_ratios = np.zeros(n_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios[buckets] = np.log(
        (trusted_counts + pseudo_count) / (expected_counts + pseudo_count)
    )
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, replacing existing columns with the same names.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of characters in `SYMBOLS`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by repeated trigrams
    - `base_failed`: whether the text is too short or too repetitive under `rules`
    - `log_ratio`: mean of `log_ratios` over the text's n-grams
    - `kept`: whether the document passes all rules

    All metrics are 0 for null or empty text. Rows are evaluated independently, so duplicates get identical results.
    """
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def evaluate_batch(batch: TextBatch) -> tuple:
        in_word = ~batch.is_space()
        starts, ends = find_true_runs(in_word)
        words = batch.tokens(starts, ends)
        word_chars = words.sum(ends - starts).astype(np.int64) - batch.count(
            batch.is_continuation()
        )
        n_symbols = batch.count(batch.is_any(SYMBOLS))
        n_repeats = _count_repeated_words(words)
        base_failed = (words.counts < rules.min_words) | (
            100 * n_repeats > rules.max_repeat_percent * words.counts
        )
        score = _mean_log_ratio(batch, broadcast_log_ratios.value)
        passed = ~base_failed & (score >= rules.min_log_ratio)
        return (
            words.counts,
            word_chars,
            n_symbols,
            _count_duplicate_lines(batch, starts),
            n_repeats,
            base_failed,
            passed,
            score,
        )

    return with_struct_fields(
        docs, make_text_udf(docs.sparkSession, evaluate_batch, _QUALITY_SCHEMA)("text")
    )


def filter_quality_documents(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    evaluated_df = evaluate_quality(
        docs.select("text", F.struct("*").alias("row")), log_ratios, rules
    )
    return evaluated_df.filter("kept").select("row.*")


def _extract_features(
    batch: TextBatch, n_buckets: int
) -> Iterator[tuple[Tokens, np.ndarray]]:
    """Yield unigrams and bigrams with their hash buckets. A token is a run of alphanumerics or of punctuation."""
    char_classes = (~batch.is_space()).view(np.uint8) + batch.is_alphanumeric().view(
        np.uint8
    )
    run_starts = find_run_starts(char_classes)
    non_space_runs = np.flatnonzero(char_classes[run_starts])
    tokens = batch.tokens(run_starts[non_space_runs], run_starts[non_space_runs + 1])
    for ngrams in (tokens, tokens.ngrams(2)):
        yield ngrams, (ngrams.hashes % np.uint64(n_buckets)).view(np.int64)


def _mean_log_ratio(batch: TextBatch, log_ratios: np.ndarray) -> np.ndarray:
    total, count = np.zeros((2, len(batch)))
    for ngrams, buckets in _extract_features(batch, len(log_ratios)):
        total += ngrams.sum(log_ratios[buckets])
        count += ngrams.counts
    return total / np.maximum(count, 1)


def _count_duplicate_lines(batch: TextBatch, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = find_true_runs(~batch.is_any("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    lines = batch.tokens(starts[has_word], ends[has_word])
    return lines.count(_find_duplicate_token_pairs(lines)[1])


def _count_repeated_words(words: Tokens) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW)
    repeat_starts = concat_ranges(words.offsets[:-1], windows.counts)[
        np.concatenate(_find_duplicate_token_pairs(windows))
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return words.count(is_repeated)


def _find_duplicate_token_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicate tokens within each text; n occurrences form a chain of n - 1 pairs."""
    keys = combine(tokens.owners.view(np.uint64), tokens.hashes)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_indices], order[duplicate_indices + 1]
