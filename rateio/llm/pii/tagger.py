"""Train the PII tagger and apply it to full texts without a shuffle."""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.llm.pii import crf
from rateio.llm.pii.features import KINDS, TokenizedTexts
from rateio.llm.pii.patterns import Span, find_pattern_spans
from rateio.llm.sampling import bounded_sample
from rateio.llm.texts import TextBatch, make_text_udf, with_struct_fields

# Small batches keep belief propagation messages in the CPU cache.
_BATCH_BYTES = 1 << 17
_TRAIN_BATCH_SIZE = 20
_MIN_FEATURE_COUNT = 3


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its vocabulary of feature hashes."""

    known_features: pd.Index
    weights: crf.Weights

    def tag(self, batch: TextBatch) -> list[list[tuple[Span, bool]]]:
        """Return `(span, by_pattern)` pairs for each text, sorted by start and kind.

        The CRF labels tokens outside the pattern matches when the probability of a single PII kind exceeds 0.5.
        """
        tokens = TokenizedTexts(batch)
        probabilities = crf.compute_marginals(
            _build_graph(tokens, self.known_features), self.weights
        )
        labels = np.zeros(len(tokens.starts), np.int64)
        kind_indices, token_indices = np.nonzero(
            (probabilities[1:] > 0.5) & (tokens.match_labels == 0)
        )
        labels[token_indices] = kind_indices + 1
        return [
            sorted(
                [(span, True) for span in pattern_spans]
                + [(span, False) for span in crf_spans],
                key=_span_sort_key,
            )
            for pattern_spans, crf_spans in zip(tokens.matches, tokens.spans(labels))
        ]


def fit_tagger(labelled_df: DataFrame, *, max_texts: int = 2000) -> Tagger:
    """Train on a deterministic sample of at most `max_texts` rows of `text` and `spans` (`kind`, `start`, `end`).

    Each `kind` must be in `KINDS`. Null texts and null span arrays are treated as empty. With no training examples,
    the tagger returns only pattern matches.
    """
    rows = bounded_sample(labelled_df.select("text", "spans"), max_texts).collect()
    train_batches = []
    features = [np.empty(0, np.uint64)]
    for batch_rows in itertools.batched(rows, _TRAIN_BATCH_SIZE):
        tokens = TokenizedTexts(TextBatch.of([row.text for row in batch_rows]))
        spans = [
            [Span(span.kind, span.start, span.end) for span in row.spans or ()]
            for row in batch_rows
        ]
        train_batches.append((tokens, tokens.labels(spans)))
        features += tokens.features()
    hashes, counts = np.unique(np.concatenate(features), return_counts=True)
    known_features = pd.Index(hashes[counts >= _MIN_FEATURE_COUNT])
    examples = [
        (_build_graph(tokens, known_features), labels)
        for tokens, labels in train_batches
    ]
    return Tagger(
        known_features, crf.train(examples, len(known_features), len(KINDS) + 1)
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace `spans`, an array of `kind`, `start`, `end` and `by_pattern`, with offsets in code points.

    Null or empty texts have no spans. Each row is tagged independently, regardless of length, so duplicate rows get
    identical spans.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(batch: TextBatch) -> list:
        return [
            [
                [(*span, by_pattern) for span, by_pattern in spans]
                for spans in broadcast_tagger.value.tag(batch)
            ]
        ]

    output_schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, detect_batch, output_schema, _BATCH_BYTES)(
            F.make_valid_utf8("text")
        ),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Overlapping spans share one placeholder.

    All rows and other columns are preserved. Null texts and texts with no detected PII are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(batch: TextBatch) -> list:
        tagged = enumerate(broadcast_tagger.value.tag(batch))
        return [
            [
                (
                    _mask_spans(batch.text(index), [span for span, _ in spans])
                    if spans
                    else None
                )
                for index, spans in tagged
            ]
        ]

    redacted = make_text_udf(
        docs.sparkSession, redact_batch, "text STRING", _BATCH_BYTES
    )(F.make_valid_utf8("text"))
    return docs.withColumn("text", F.coalesce(redacted["text"], "text"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask the spans, then reapply the patterns until nothing matches, since masking can expose new matches."""
    while spans:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = find_pattern_spans(text)
    return text


def _build_graph(tokens: TokenizedTexts, known_features: pd.Index) -> crf.Graph:
    feature_ids = np.stack(
        [known_features.get_indexer(hashes) for hashes in tokens.features()]
    )
    return crf.Graph(feature_ids, tokens.cuts, tokens.skips())


def _span_sort_key(found: tuple[Span, bool]) -> tuple[int, int]:
    return found[0].start, KINDS.index(found[0].kind)
