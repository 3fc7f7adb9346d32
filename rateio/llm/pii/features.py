"""Batch tokenization and feature extraction for the PII CRF."""

import functools
from collections.abc import Iterator, Sequence

import numpy as np

from rateio.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    find_run_starts,
    find_true_runs,
)
from rateio.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from rateio.llm.texts import TextBatch

KINDS = (*PATTERN_KINDS, "person", "address", "id")

# Number of subsequent occurrences each token links to. This connects all occurrences without an edge for every pair.
SKIP_NEIGHBOURS = 2

# Punctuation treated as part of a token when it has letters or digits on both sides.
_CONNECTORS = ".@_-/"
_LOWER, _CAPITALISED, _UPPER, _NUMERIC, _MAILBOX = range(1, 6)


class TokenizedTexts:
    """Tokens and features for a batch of texts. Label 0 means non-PII, and label `i + 1` means `KINDS[i]`."""

    def __init__(self, batch: TextBatch):
        self.batch = batch
        self.in_token = in_token = batch.is_alphanumeric()
        in_token[1:-1] |= batch.is_any(_CONNECTORS)[1:-1] & in_token[:-2] & in_token[2:]
        self.starts, self.ends = find_true_runs(in_token)
        self.words = batch.lower().tokens(self.starts, self.ends)

        digit_offsets = np.flatnonzero(batch.is_between("0", "9"))
        self.n_digits = np.bincount(
            np.searchsorted(self.ends, digit_offsets, "right"),
            minlength=len(self.starts),
        )
        self.at_signs = batch.is_any("@")
        candidate_counts = self.words.count(self.n_digits > 0) + batch.count(
            self.at_signs
        )
        self.matches = [
            find_pattern_spans(batch.text(index)) if count else []
            for index, count in enumerate(candidate_counts)
        ]
        self.match_labels = self.labels(self.matches)

    @property
    def cuts(self) -> np.ndarray:
        """The index of the last token before each boundary between texts."""
        return find_run_starts(self.words.owners)[1:] - 1

    def features(self) -> Iterator[np.ndarray]:
        """Yield per-token hashes for each feature template, covering spelling, shape, punctuation and context words."""
        data = self.batch.data
        word = self.words.hashes
        case = self._case
        shape = np.where(
            case == _NUMERIC,
            32 * self.n_digits.clip(max=20) + (self.ends - self.starts).clip(max=31),
            0,
        )
        shape = shape.view(np.uint64) << np.uint64(3) | case
        left_delimiter = data[self.starts - 1]
        right_delimiter = data[self.ends]
        left_delimiter = np.where(
            left_delimiter == ord(" "),
            self._nearby(right_delimiter, -1),
            left_delimiter,
        )
        previous_word = self._nearby(word, -1)
        previous_case = self._nearby(case, -1)
        next_case = self._nearby(case, 1)
        second_previous_word = self._nearby(word, -2)
        templates = (
            (word,),
            (case, self.match_labels.view(np.uint64), self._is_doubled),
            (shape, left_delimiter, right_delimiter),
            (case, previous_case, next_case, left_delimiter, right_delimiter),
            (case, left_delimiter, previous_word),
            (case, previous_word, second_previous_word),
            (case, left_delimiter, previous_case, second_previous_word),
            (case, right_delimiter, self._nearby(word, 1)),
            (case, right_delimiter, next_case, self._nearby(word, 2)),
        )
        for template_id, components in enumerate(templates):
            yield functools.reduce(
                lambda acc, x: acc * GOLDEN_RATIO_64 + x,
                (*components, np.uint64(template_id)),
            )

    def skips(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build skip edges between a text's repeated names (ignoring case) and long numbers (ignoring punctuation)."""
        is_number = self.n_digits >= 5
        is_name = (self._case == _CAPITALISED) | (self._case == _UPPER)
        candidates = np.flatnonzero((is_number | is_name) & ~self._is_doubled)
        normalised_hashes = self.words.hashes.copy()
        normalised_hashes[is_number] = self._without_punctuation(
            self.starts[is_number], self.ends[is_number]
        )
        keys = (
            normalised_hashes[candidates]
            + self.words.owners[candidates].view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(keys, kind="stable")
        candidates, keys = candidates[order], keys[order]
        matches_by_lag = {
            lag: np.flatnonzero(keys[:-lag] == keys[lag:])
            for lag in range(1, SKIP_NEIGHBOURS + 1)
        }
        return [
            (candidates[indices], candidates[indices + lag])
            for lag, indices in matches_by_lag.items()
        ]

    def labels(self, spans_by_text: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert spans to token labels. Each token takes the label of an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self.starts), np.int64)
        for index, spans in enumerate(spans_by_text):
            if spans:
                token_slice, starts, ends = self._in_code_points(index)
                for kind, start, end in spans:
                    overlap = slice(
                        np.searchsorted(ends, start, "right"),
                        np.searchsorted(starts, end),
                    )
                    labels[token_slice][overlap] = KINDS.index(kind) + 1
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert token labels to spans for each text, merging consecutive tokens with the same nonzero label."""
        spans_by_text = [[] for _ in range(len(self.batch))]
        for index in np.flatnonzero(self.words.count(labels > 0)):
            token_slice, starts, ends = self._in_code_points(index)
            run_starts = find_run_starts(labels[token_slice])
            runs = np.stack(
                (
                    labels[token_slice][run_starts],
                    starts[run_starts],
                    ends[np.roll(run_starts, -1) - 1],
                ),
                axis=1,
            )
            spans_by_text[index] = [
                Span(KINDS[label - 1], start, end)
                for label, start, end in runs[runs[:, 0] > 0].tolist()
            ]
        return spans_by_text

    @functools.cached_property
    def _case(self) -> np.ndarray:
        data = self.batch.data
        first = data[self.starts]
        second = data[self.starts + 1]
        last = data[self.ends - 1]
        # Accented Latin-1 capitals are encoded as C3 80 to C3 9E in UTF-8.
        is_capital = (first >= ord("A")) & (first <= ord("Z")) | (first == 0xC3) & (
            second <= 0x9E
        )
        is_upper = is_capital & (last >= ord("A")) & (last <= ord("Z"))
        cases = np.select(
            [self.n_digits > 0, is_upper, is_capital],
            [_NUMERIC, _UPPER, _CAPITALISED],
            _LOWER,
        )
        cases[
            np.searchsorted(self.ends, np.flatnonzero(self.at_signs & self.in_token))
        ] = _MAILBOX
        return cases.astype(np.uint64)

    @functools.cached_property
    def _is_doubled(self) -> np.ndarray:
        """A boolean mask of tokens that equal an adjacent token, ignoring case."""
        word = self.words.hashes
        return (word == self._nearby(word, -1)) | (word == self._nearby(word, 1))

    def _nearby(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value `distance` tokens ahead of each token (behind if negative), or 0 outside its text."""
        shifted = np.roll(values, -distance)
        offsets = self.words.offsets
        n_padding = np.minimum(self.words.counts, abs(distance))
        shifted[
            concat_ranges(
                offsets[:-1] if distance < 0 else offsets[1:] - n_padding, n_padding
            )
        ] = 0
        return shifted

    def _without_punctuation(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        token_bytes = (
            self.batch.data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        normalised = np.frombuffer(
            b" ".join(token_bytes).translate(None, _CONNECTORS.encode()).lower()
            + b"\n",
            np.uint8,
        )
        return TextBatch(normalised, np.array([0, len(normalised)])).words().hashes

    def _in_code_points(self, index: int) -> tuple[slice, np.ndarray, np.ndarray]:
        """Return one text's token slice and the tokens' start and end offsets within that text, in code points."""
        text_start, text_end = self.batch.offsets[index : index + 2]
        token_slice = slice(*self.words.offsets[index : index + 2])
        continuations = np.flatnonzero(self.batch.data[text_start:text_end] >> 6 == 2)
        starts = self.starts[token_slice] - text_start
        ends = self.ends[token_slice] - text_start
        return (
            token_slice,
            starts - np.searchsorted(continuations, starts),
            ends - np.searchsorted(continuations, ends),
        )
