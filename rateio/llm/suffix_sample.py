"""Suffix sampling for a sparse suffix array that finds every repeated substring of a given length.

A *window* is a substring of that length. Its *anchor* is a content-defined position near its start, a minimizer
(Roberts et al., 2004), so identical windows have their anchors at the same offset. A run of consecutive windows shares
one anchor, and all of them contain that anchor's *core*: the *seeds* that start at it and at the next few anchors.

    first    last  origin                            core_end        last + min_bytes
    |--------|-----|======= seeds of the core =======|---------------|
    '- left flank -'                                 '- right flank -'
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rateio.llm.arrays import (
    GOLDEN_RATIO_64,
    combine,
    concat_ranges,
    find_run_starts,
    find_true_runs,
)
from rateio.llm.texts import TextBatch

_POSITION_MASK = np.uint64((1 << 32) - 1)
_ANCHOR_BATCH_SIZE = 1 << 14
_MAX_STEP = 12


@dataclass(frozen=True)
class WindowGeometry:
    """Sampling parameters derived from the window length."""

    min_bytes: int

    def __post_init__(self):
        if self.min_bytes < 16:
            raise ValueError("Repeats must be at least 16 bytes long.")

    @property
    def step(self) -> int:
        """The square root of `choices`."""
        return min(math.isqrt(self.min_bytes * 3 // 8), _MAX_STEP)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions at the start of a window."""
        return self.step**2

    @property
    def seed(self) -> int:
        """The seed length: the number of bytes read to select an anchor."""
        return self.choices + 7

    @property
    def reach(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows are guaranteed to contain."""
        return self.min_bytes - self.choices + 1


class Suffixes(NamedTuple):
    """A columnar batch of anchors. Positions are relative to the start of the text at index `owner`.

    An anchor's windows start at positions `first` to `last`; anchors near the end of a text have none. A row with
    `n_seeds` of 0 is not an anchor: it marks a periodic region whose windows duplicate each other.
    """

    owner: np.ndarray
    number: np.ndarray
    n_seeds: np.ndarray
    seed_hash: np.ndarray
    flank_hash: np.ndarray
    first: np.ndarray
    last: np.ndarray
    origin: np.ndarray
    core_end: np.ndarray


def sample_suffixes(batch: TextBatch, geometry: WindowGeometry) -> Iterator[Suffixes]:
    """Yield the periodic regions and then the anchors of a batch of texts."""
    first, last, origin = _find_minimizers(batch, geometry.choices)
    text_idx = np.searchsorted(batch.offsets, origin, "right") - 1
    start, end = batch.offsets[text_idx], batch.offsets[text_idx + 1] - 1
    in_bounds = (last >= start) & (origin + geometry.seed <= end)
    text_idx, start, end, first, last, origin = (
        arr[in_bounds] for arr in (text_idx, start, end, first, last, origin)
    )
    first, last = np.maximum(first, start), np.minimum(last, end - geometry.min_bytes)

    anchor_idx = np.arange(len(origin))
    last_seed = (
        np.searchsorted(
            origin, np.minimum(origin + geometry.reach, end) - geometry.seed, "right"
        )
        - 1
    )
    core_end = origin[last_seed] + geometry.seed
    seed_hashes = _hash_ranges(batch, origin, origin + geometry.seed)

    # Consecutive equal seeds indicate a periodic region. Its middle anchors are redundant, so keep only the two ends.
    run_first, run_last = find_true_runs(
        (seed_hashes[1:] == seed_hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    middle_start = np.searchsorted(
        origin, origin[run_first] + 2 * geometry.choices + geometry.min_bytes
    )
    middle_end = np.searchsorted(origin, origin[run_last] - geometry.min_bytes)
    is_long = middle_start < middle_end
    keep_idx = np.delete(
        anchor_idx,
        concat_ranges(middle_start[is_long], (middle_end - middle_start)[is_long]),
    )
    run_first = run_first[is_long]
    run_last = run_last[is_long]
    run_windows = np.stack(
        (origin[run_first], origin[run_last] + geometry.seed - geometry.min_bytes)
    )
    zeros = np.zeros_like(run_first)
    yield Suffixes(
        text_idx[run_first],
        zeros,
        zeros,
        zeros,
        zeros,
        *(run_windows - start[run_first]),
        zeros,
        zeros,
    )

    left_hashes = _hash_ranges(batch, first[keep_idx], origin[keep_idx])
    right_hashes = _hash_ranges(
        batch,
        core_end[keep_idx],
        np.maximum(last + geometry.min_bytes, core_end)[keep_idx],
    )
    yield Suffixes(
        text_idx[keep_idx],
        (anchor_idx - np.searchsorted(text_idx, text_idx))[keep_idx],
        (last_seed - anchor_idx + 1)[keep_idx],
        seed_hashes[keep_idx].view(np.int64),
        combine(left_hashes, right_hashes).view(np.int64),
        *((position - start)[keep_idx] for position in (first, last, origin, core_end)),
    )


def _find_minimizers(
    batch: TextBatch, n_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first position, last position and minimizer of each run of positions that share a minimizer.

    A position's minimizer is the one with the smallest hash among the next `n_candidates`; ties go to the leftmost.
    """
    minima = batch.octets * GOLDEN_RATIO_64 & ~_POSITION_MASK | np.arange(
        len(batch.data), dtype=np.uint64
    )
    width = 1
    while width < n_candidates:
        shift = min(width, n_candidates - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    first = find_run_starts(minima)
    return (
        first,
        first + np.diff(first, append=len(minima)) - 1,
        (minima[first] & _POSITION_MASK).view(np.int64),
    )


def _hash_ranges(batch: TextBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in chunks to bound memory, since they overlap, heavily so in text with a short period."""
    split_points = range(_ANCHOR_BATCH_SIZE, len(starts), _ANCHOR_BATCH_SIZE)
    return np.concatenate(
        list(
            map(
                batch.hash, np.split(starts, split_points), np.split(ends, split_points)
            )
        )
    )
