"""Text scoring with an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark writes n-gram counts to sorted hash arrays on shared storage. Workers memory-map them, so scoring is a single scan
with no shuffle, and only a few totals and discounts pass through the driver.
"""

import dataclasses
import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio import storage
from rateio.llm.ngram_counts import Histories, NgramCounts, count_ngrams
from rateio.llm.texts import TextBatch, make_text_udf, with_struct_fields
from rateio.plans.scratch import scratch_path
from rateio.plans.tasks import map_rows

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too skewed to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BATCH_BYTES = 1 << 21
_SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"


@dataclass(frozen=True)
class OrderTotals:
    """Statistics for one order: `total` count, distinct n-grams (`types`) and counts of counts for 1 to 4 (`small`)."""

    total: int = 0
    types: int = 0
    small: Sequence[int] = (0, 0, 0, 0)

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        if all(self.small):
            scale = self.small[0] / (self.small[0] + 2 * self.small[1])
            estimates = [
                k - (k + 1) * scale * self.small[k] / self.small[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    @property
    def as_context(self) -> np.ndarray:
        """These totals as a context table row. For unigrams, this is the row for the empty context."""
        return np.array(
            [[self.total, *self.small[:2], self.types - sum(self.small[:2])]]
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """Persisted n-gram counts and per-order totals. Order 0 holds the raw word counts."""

    tables: NgramCounts
    totals: Sequence[OrderTotals]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.totals[0].total

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the model from the latest completed `fit_model` run in `folder`."""
        with storage.open_file(
            f"{storage.qualify_path(spark, folder)}/model.json"
        ) as file:
            metadata = json.loads(file.read())
        return cls(
            NgramCounts(**metadata["tables"]),
            [OrderTotals(**totals) for totals in metadata["totals"]],
        )


def fit_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    n_passes: int = 8,
    shard_bytes: int = 8 << 20,
) -> KneserNeyModel:
    """Fit a model on all n-grams up to `order` in the `text` column, saving it to `folder` or else to scratch storage.

    Tokens are ASCII-lowercased words, followed by an end-of-text token. Null text is treated as empty, and rows are not
    deduplicated. `n_passes` must be a power of two. Each pass scans the texts once; more passes use less disk and give
    the same model. Each table has one shard per `shard_bytes` of text, and a task needs about 30 times that much memory
    to build one. A new model is written alongside earlier ones and supersedes them only once it is complete.
    """
    if order < 1 or n_passes.bit_count() != 1:
        raise ValueError(
            "The order must be positive and the number of passes a power of two."
        )
    spark = docs.sparkSession
    folder = (
        storage.qualify_path(spark, folder)
        if folder
        else scratch_path(spark, "language-model")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = n_passes * math.ceil(n_bytes / (n_passes * shard_bytes))
    tables = NgramCounts(
        f"{folder}/counts-{uuid.uuid4().hex[:12]}",
        order,
        n_passes,
        n_shards,
        by_suffix=order > 2,
    )
    count_ngrams(docs, tables)
    model = KneserNeyModel(tables, _compute_order_totals(spark, tables))
    storage.write_file(
        folder, "model.json", json.dumps(dataclasses.asdict(model)).encode()
    )
    return model


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each document's full text, adding or replacing the following columns.

    - `n_tokens` and `n_known`: the total and in-vocabulary token counts
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing
    - `score` and `perplexity`: the log10 probability and perplexity under the model

    All out-of-vocabulary words share one extra vocabulary entry. A null or empty text contains only the end-of-text
    token. A model fitted on an empty corpus scores every text as 0.
    """
    tables = model.tables
    word_totals = model.totals[0]
    ngrams = [tables.grams(n) for n in range(tables.order + 1)]
    contexts = {n: tables.contexts(n) for n in range(2, tables.order + 1)}

    def score_batch(batch: TextBatch) -> tuple:
        histories = Histories(batch, tables.order)
        tokens = histories.tokens
        codes, unique_hashes = pd.factorize(tokens.hashes)
        counts = ngrams[0].look_up(unique_hashes)[:, 0]
        base_log_probs = np.log10(
            (counts + 1) / (word_totals.total + word_totals.types + 1)
        )

        unigram_totals = model.totals[1]
        uniform_prob = 1 / (word_totals.types + 1)
        probs = _interpolate(
            ngrams[1].look_up(unique_hashes),
            unigram_totals.as_context,
            unigram_totals,
            uniform_prob,
        )[codes]
        for n, context_keys in histories.contexts.items():
            if tables.lies_with_suffix(n):
                context_keys = tables.gram_keys(
                    histories.contexts[n - 1], histories.earlier[n - 1]
                )
            context_stats = contexts[n].look_up(context_keys)
            seen_idx = np.flatnonzero(context_stats[:, 0])
            word_hashes = tokens.hashes[seen_idx]
            suffixes = (
                tables.gram_keys(histories.contexts[n - 1][seen_idx], word_hashes)
                if tables.lies_with_suffix(n)
                else None
            )
            ngram_counts = ngrams[n].look_up(
                tables.gram_keys(context_keys[seen_idx], word_hashes), suffixes
            )
            probs[seen_idx] = _interpolate(
                ngram_counts,
                context_stats.take(seen_idx, axis=0),
                model.totals[n],
                probs[seen_idx],
            )
        scores = tokens.sum(np.log10(probs))
        n_known = tokens.count(counts[codes] > 0)
        return (
            tokens.counts,
            n_known,
            tokens.sum(base_log_probs[codes]),
            scores,
            10 ** (-scores / tokens.counts),
        )

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, score_batch, _SCORE_SCHEMA, _BATCH_BYTES)(
            "text"
        ),
    )


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    totals: OrderTotals,
    lower: np.ndarray | float,
) -> np.ndarray:
    """Return interpolated probabilities, redistributing each context's discounted mass by the lower-order model."""
    counts, discounts = counts[:, 0], totals.discounts
    if not totals.total:
        return np.broadcast_to(lower, len(counts))
    backoff_mass = context_stats @ discounts
    return (
        counts - discounts[np.minimum(counts, 3)] + backoff_mass * lower
    ) / context_stats[:, 0]


def _compute_order_totals(
    spark: SparkSession, tables: NgramCounts
) -> list[OrderTotals]:
    ngrams = [tables.grams(n) for n in range(tables.order + 1)]

    def compute_histograms(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            for n, table in enumerate(ngrams):
                if row.id not in table.empty:
                    counts, n_types = table.histogram(row.id)
                    yield from (
                        (n, *pair)
                        for pair in zip(counts[:, 0].tolist(), n_types.tolist())
                    )

    counts_of_counts = F.array(
        *(
            F.sum(F.when(F.col("count") == k, F.col("types")).otherwise(0))
            for k in (1, 2, 3, 4)
        )
    )
    rows = (
        map_rows(
            spark.range(tables.n_shards),
            compute_histograms,
            "n INT, count BIGINT, types BIGINT",
        )
        .groupBy("n")
        .agg(F.sum(F.col("count") * F.col("types")), F.sum("types"), counts_of_counts)
        .collect()
    )
    totals = {n: OrderTotals(*values) for n, *values in rows}
    return [totals.get(n, OrderTotals()) for n in range(tables.order + 1)]
