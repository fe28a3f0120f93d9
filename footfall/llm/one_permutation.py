"""MinHash signatures by one-permutation hashing with optimal densification (Shrivastava, 2017)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from footfall.llm.hashing import mix64

# Allowed Hamming distance between signatures of similar sets, in standard deviations above the mean.
TOLERANCE = 6


@dataclass(frozen=True)
class LshBanding:
    """A signature has one integer per band, packing a few bits from each of ``rows`` bins.

    Two sets with similarity s match in no band with probability (1 - s ** rows) ** bands, about
    5e-9 at s = 0.8 with the defaults. This false negative rate is higher for sets with fewer
    elements than bins, where a bin collision hides an element from the signature.
    """

    bands: int = 48
    rows: int = 5

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def bits_per_bin(self) -> int:
        return 64 // self.rows

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature per sorted array of distinct hashes. Undefined for empty sets."""
        values = densify(*bin_minima(sets, self.bins))
        # Salt with the bin index, or a small set would repeat the same few bit patterns across bins.
        values = mix64(values + np.arange(self.bins, dtype=np.uint64))
        bit_fields = (values >> (64 - self.bits_per_bin)).reshape(
            len(sets), self.bands, self.rows
        )
        shifts = np.arange(self.rows, dtype=np.uint64) * self.bits_per_bin
        return np.bitwise_or.reduce(bit_fields << shifts, axis=2).view(np.int64)

    def max_differing_bits(self, similarity: float) -> int:
        """Return a high-probability upper bound on signature Hamming distance at this similarity.

        A bin differs with probability 1 - similarity, in which case half its bits differ on average.
        """
        p_mismatch = 1 - similarity
        half_bits = self.bits_per_bin / 2
        variance = self.bins * p_mismatch * (similarity * half_bits**2 + half_bits / 2)
        return math.ceil(
            self.bins * p_mismatch * half_bits + TOLERANCE * math.sqrt(variance)
        )


def bin_minima(
    sets: Sequence[np.ndarray], n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's minimum hash per equal-width bin, and a mask of the non-empty bins."""
    bin_edges = np.array([i * 2**64 // n_bins for i in range(n_bins)], np.uint64)
    minima = np.zeros((len(sets), n_bins), np.uint64)
    offsets = np.zeros((len(sets), n_bins + 1), np.int32)
    for row, hashes in enumerate(sets):
        if len(hashes):
            offsets[row, :-1], offsets[row, -1] = hashes.searchsorted(bin_edges), len(
                hashes
            )
            minima[row] = hashes.take(offsets[row, :-1], mode="clip")
    return minima, np.diff(offsets) > 0


def densify(minima: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own probe sequence.

    All sets use the same sequences, so two sets match in a bin with probability equal to their
    similarity.
    """
    values, n_bins = minima.copy(), minima.shape[1]
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    probes = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        probes += n_bins
        source_bins = (mix64(probes) % n_bins).astype(np.intp)[bins]
        found = filled[rows, source_bins]
        values[rows[found], bins[found]] = minima[rows[found], source_bins[found]]
        rows, bins = rows[~found], bins[~found]
    return values
