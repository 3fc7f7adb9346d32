"""Shingle sets and their min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, two sets have the same minimum with probability J, their Jaccard similarity, and the same
holds for the maximum. Using both halves the number of permutations. One element cannot be both, so the two matches are
slightly negatively correlated, and their mean is an unbiased estimator of J with lower variance than a MinHash
signature of the same length.
"""

import math
from dataclasses import dataclass

import numpy as np

from rateio.llm.arrays import combine, lengths_to_offsets, mix64
from rateio.llm.texts import TextBatch, Tokens


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. Each band holds the minima and maxima of `band_permutations` permutations. The number of bands is chosen
    so that a pair exactly at the threshold shares no band with at most `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_permutations: int = 3
    miss_probability: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.band_permutations) < 1
        ):
            raise ValueError(
                f"{self} needs a percent from 1 to 100 and counts of at least 1."
            )

    @property
    def n_bands(self) -> int:
        """The number of bands."""
        match_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            max(math.ceil(math.log(self.miss_probability) / math.log1p(-match_prob)), 2)
            if match_prob < 1
            else 2
        )


def build_shingle_sets(batch: TextBatch, shingle_words: int) -> Tokens:
    """Return each text's distinct lowercase word shingles, sorted by hash.

    A text with at least one word but fewer than `shingle_words` becomes a single shingle.
    """
    words = batch.lower().words()
    shingles = words.ngrams(shingle_words)
    sets = np.split(shingles.hashes, shingles.offsets[1:-1])
    for n_words in np.intersect1d(words.counts, np.arange(1, shingle_words)):
        short_shingles = words.ngrams(n_words)
        for index in np.flatnonzero(words.counts == n_words):
            sets[index] = short_shingles.hashes[
                short_shingles.offsets[index] : short_shingles.offsets[index + 1]
            ]
    sorted_sets = Tokens(
        np.concatenate([np.sort(hashes) for hashes in sets]),
        lengths_to_offsets([len(hashes) for hashes in sets]),
    )
    is_first = sorted_sets.hashes != np.roll(sorted_sets.hashes, 1)
    is_first[sorted_sets.offsets[:-1][sorted_sets.counts > 0]] = True
    return Tokens(
        sorted_sets.hashes[is_first], lengths_to_offsets(is_first)[sorted_sets.offsets]
    )


def compute_set_digests(sets: Tokens) -> np.ndarray:
    """Return a digest of two 64-bit integers that identifies each set."""
    prefix_sums = (
        np.cumulative_sum(values, include_initial=True)
        for values in (sets.hashes, mix64(sets.hashes))
    )
    return np.stack([np.diff(totals[sets.offsets]) for totals in prefix_sums], axis=1)


def compute_signatures(sets: Tokens, n_permutations: int) -> np.ndarray:
    """Return min and max hashes as an array of shape (2, n_permutations, n_sets), with 0 for empty sets."""
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = mix64(np.arange(n_permutations, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(sets.counts)
    starts = sets.offsets[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((2, n_permutations, len(sets.counts)), np.uint64)
    for index, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures


def compute_band_keys(sets: Tokens, similarity: Similarity) -> np.ndarray:
    """Return one LSH bucket key per band for each set.

    Each permutation's maximum is assigned to the band after its minimum. This keeps the values within a band
    independent, and the negative correlation between the two lowers the probability that no band matches.
    """
    shape = 2, similarity.band_permutations, similarity.n_bands, len(sets.counts)
    minima, maxima = compute_signatures(
        sets, similarity.band_permutations * similarity.n_bands
    ).reshape(shape)
    keys = mix64(np.arange(similarity.n_bands, dtype=np.uint64))[:, None]
    for min_hashes, max_hashes in zip(minima, np.roll(maxima, 1, axis=1)):
        keys = combine(keys, min_hashes << np.uint64(32) | max_hashes)
    return keys.T
