"""A compressed FM-index over the words of one shard (Ferragina and Manzini, 2000).

All searches in a shard are vectorized with NumPy and advance one symbol per step.
"""

import numpy as np

from footfall.llm.hashing import lengths_to_offsets

# The symbol that terminates each passage. Matches never span it.
SEPARATOR = 0

# Search a passage's unresolved windows coarse to fine: every 32nd, every fourth, then the rest.
_STRIDES = (32, 4, 1)

_LOW_BITS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self.words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        word_rank = np.bitwise_count(
            self.words.take(word_index) & _LOW_BITS.take(positions & 63)
        )
        return self._ones_before.take(word_index) + word_rank


class WaveletTree:
    """Answers rank queries on a sequence, which must contain every symbol from 0 to its maximum.

    Each node splits a symbol range into two of roughly equal total frequency, so frequent symbols
    have short paths and the tree's size in bits is close to the sequence's entropy. A node's ID is
    the first symbol of its right subtree, and 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        alphabet_size = len(self.smaller) - 1
        self._children = np.zeros((alphabet_size, 2), np.int32)
        self._starts = np.zeros(alphabet_size, np.int64)

        low = np.array([0])
        high = np.array([alphabet_size])
        nodes = self._middles(low, high)
        self._root = nodes[0]
        levels = []
        while len(nodes):
            sizes = self.smaller[high] - self.smaller[low]
            self._starts[nodes] = sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1]
            goes_right = sequence >= np.repeat(nodes, sizes)
            levels.append(goes_right)

            sequence = np.concatenate([sequence[~goes_right], sequence[goes_right]])
            low = np.concatenate([low, nodes])
            high = np.concatenate([nodes, high])
            children = self._middles(low, high)
            self._children[nodes] = children.reshape(2, -1).T
            is_internal = children > 0
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            nodes = children[is_internal]
        self.bits = BitVector(np.concatenate(levels))
        self._ones_before = self.bits.rank(self._starts)

    def _middles(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        pivot = np.searchsorted(
            self.smaller, (self.smaller[low] + self.smaller[high]) // 2
        )
        return np.where(high - low > 1, np.clip(pivot, low + 1, high - 1), 0).astype(
            np.int32
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.full(len(symbols), self._root)
        while len(active):
            ones = self.bits.rank(self._starts.take(nodes) + positions)
            ones -= self._ones_before.take(nodes)
            goes_right = symbols >= nodes
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children.take(2 * nodes + goes_right)
            if not nodes.all():
                done = np.flatnonzero(nodes == 0)
                pending = np.flatnonzero(nodes)
                ranks[:, active[done]] = positions.take(done, axis=1)
                active = active[pending]
                nodes = nodes[pending]
                symbols = symbols[pending]
                positions = positions.take(pending, axis=1)
        return ranks


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators get unique keys to limit the rounds."""
    is_separator = text == SEPARATOR
    keys = np.where(
        is_separator, np.cumsum(is_separator), text.astype(np.int64) + len(text)
    )
    ranks = np.zeros(len(text), np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order]) > 0
        if is_new_key.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_key)
        keys = ranks * len(text) + np.roll(ranks, -prefix_length)
        prefix_length *= 2


class FmIndex:
    """An FM-index over passages of positive integer symbols, each terminated by ``SEPARATOR``."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self.transform = WaveletTree(text[suffix_array(text) - 1])

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending just before each position in ``ends``.

        A match must occur at least ``min_counts[i]`` times in the index. ``query`` has the same
        format as the indexed text. Lengths are capped at ``max_length``.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._length]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            symbols = query[ends[active] - length]
            bounds = self.transform.smaller[symbols] + self.transform.rank(
                symbols, bounds
            )
            matches = (symbols != SEPARATOR) & (
                bounds[1] - bounds[0] >= min_counts[active]
            )
            active = active[matches]
            bounds = bounds.compress(matches, axis=1)
            if not len(active):
                break
            lengths[active] = length
        return lengths

    def long_matches(
        self, query: np.ndarray, min_counts: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage IDs, starts and ends of spans covering matches of at least ``min_length``.

        One search can resolve several windows of ``min_length`` symbols. A long match covers every
        window inside it, and a short match rules out every window containing both it and the
        preceding symbol. Each passage's last window is searched first, which is enough for an
        exact duplicate, followed by the unresolved windows at decreasing strides.
        """
        passage_ends = np.flatnonzero(query == SEPARATOR)
        passage_starts = np.concatenate([[0], passage_ends[:-1] + 1])
        window_counts = np.maximum(passage_ends - passage_starts - min_length + 1, 0)
        passage_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = (
            np.arange(len(passage_ids)) - lengths_to_offsets(window_counts)[passage_ids]
        )
        ends = passage_starts[passage_ids] + offsets + min_length

        unresolved = np.ones(len(ends), bool)
        lengths = np.zeros(len(ends), np.int64)
        for mask in (
            ends == passage_ends[passage_ids],
            *(offsets % stride == 0 for stride in _STRIDES),
        ):
            batch = np.flatnonzero(mask & unresolved)
            batch_min_counts = min_counts[passage_ids[batch]]
            lengths[batch] = self.matching_statistics(
                query, ends[batch], batch_min_counts, len(query)
            )
            boundary = ends[batch] - lengths[batch] + min_length
            low = np.minimum(boundary, ends[batch])
            high = np.maximum(boundary, ends[batch] + 1)
            unresolved &= ~_in_any_range(ends, low, high)
        is_long = lengths >= min_length
        return (
            passage_ids[is_long],
            (offsets + min_length - lengths)[is_long],
            (offsets + min_length)[is_long],
        )


def _in_any_range(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted ``values`` that fall in any half-open range ``[low, high)``."""
    indices = (np.searchsorted(values, bound) for bound in (low, high))
    start_counts, end_counts = (
        np.bincount(index, minlength=len(values) + 1) for index in indices
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
