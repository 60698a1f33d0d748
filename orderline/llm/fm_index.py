"""The FM-index of one shard (Ferragina and Manzini, "Opportunistic data structures", 2000).

Instead of the text or its suffix array, the index stores two wavelet trees: one over the
Burrows-Wheeler transform for backward search, and one over the document of each suffix. All
queries are vectorised, so the searches for a whole shard run as one batch.
"""

import numpy as np

from orderline.llm import arrays


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.ones_through = np.cumsum(np.bitwise_count(self.words), dtype=np.int32)
        self.n_zeros = len(bits) - int(self.ones_through[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        remaining_bits = self.words.take(word_indices) >> (positions & 63).view(
            np.uint64
        )
        return self.ones_through.take(word_indices) - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A pointerless wavelet tree that stores an integer sequence as one bit vector per level.

    Uses the layout from Claude et al., "The wavelet matrix" (2015). Position ranges are passed
    as a two-row array of starts and stops.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            is_set = values & (1 << shift) != 0
            self.levels.append((shift, _RankBitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its rank at the given position."""
        for shift, bits in self.levels:
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (values >> shift & 1) * (bits.n_zeros + ones - zeros)
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. Empty ranges give at least the largest stored value."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, bits in self.levels:
            ones = bits.ones_before(ranges)
            zeros = ranges - ones
            has_no_zero = zeros[0] == zeros[1]
            ranges = zeros + has_no_zero * (bits.n_zeros + ones - zeros)
            min_values = 2 * min_values + has_no_zero
        return min_values


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, treating each separator (0) as a unique symbol."""
    size = len(text)
    keys = np.where(text == 0, np.arange(size), text + size)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        sorted_ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if sorted_ranks[-1] == size:
            return order
        ranks = np.empty(size, np.int64)
        ranks[order] = sorted_ranks
        keys = ranks * (size + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2


class FMIndex:
    """An FM-index over passages, where passage ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``.

    Symbols are numbered from 1. ``doc_indices`` holds each passage's zero-based document index.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_indices: np.ndarray
    ):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.documents = WaveletTree(
            doc_indices.astype(np.int32).repeat(np.diff(offsets) + 1)[suffix_array]
        )
        symbol_offsets = arrays.sizes_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self.leaf_shift = symbol_offsets - self.preceding.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def extend_left(self, ranges: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each pattern's suffix range after prepending a symbol (one backward search step)."""
        return self.preceding.descend(symbols, ranges) + self.leaf_shift[symbols]

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Find spans covering the passage text that also occurs in an earlier indexed document.

        Returns three rows (passage, start, stop) for matches of at least ``min_length`` symbols.
        Backward search finds a position's matching statistic: the length of the longest match
        ending there. After a long match, only positions whose windows extend past its start can
        add coverage, so the others are skipped.
        """
        passage = np.flatnonzero(np.diff(offsets) >= min_length)
        stop = np.diff(offsets)[passage]
        start = stop.copy()
        full_range = np.array([[0], [self.size]])
        ranges = full_range.repeat(len(passage), axis=1)
        matches = [np.empty((3, 0), np.int64)]
        while len(passage):
            ranges = self.extend_left(ranges, symbols[offsets[passage] + start - 1])
            is_extended = self.documents.minimum(ranges) < doc_indices[passage]
            is_extended &= ranges[0] < ranges[1]
            start = start - is_extended
            is_maximal = ~is_extended | (start == 0)
            is_long = stop - start >= min_length
            matches.append(np.stack([passage, start, stop])[:, is_maximal & is_long])

            stop = np.where(is_maximal, np.minimum(stop, start + min_length) - 1, stop)
            start = np.where(is_maximal, stop, start)
            ranges = np.where(is_maximal, full_range, ranges)
            is_active = stop >= min_length
            passage = passage[is_active]
            start = start[is_active]
            stop = stop[is_active]
            ranges = ranges.compress(is_active, axis=1)
        return np.concatenate(matches, axis=1)
