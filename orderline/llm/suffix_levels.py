"""Incremental suffix array index, based on Bentley and Saxe, "Decomposable searching problems".

Suffix arrays do not support insertion, so each batch gets its own, and the index holds at most one
array per power-of-two batch count. For n batches, each suffix is merged O(log n) times and each
new batch is compared against O(log n) arrays.
"""

from typing import NamedTuple

import numpy as np

from orderline.llm import arrays

_SCAN_SUFFIXES = 4096


class Level(NamedTuple):
    """Sorted suffixes of ``n_batches`` batches, with 8-byte prefixes as integers in ``heads``."""

    suffixes: np.ndarray
    heads: np.ndarray
    n_batches: int


class SuffixLevels:
    """Index that finds suffixes of ``data`` sharing their first ``depth`` bytes with another.

    Suffixes are sorted by that prefix only, and each level stores one suffix per distinct prefix.
    """

    def __init__(self, data: np.ndarray, depth: int):
        padded = np.concatenate([data, np.zeros(max(depth, 8), np.uint8)])
        self._prefixes = np.ndarray(len(data), f"S{depth}", padded, strides=1)
        self._eights = np.ndarray(len(data), ">u8", padded, strides=1)
        self._beyond_depth = np.uint64(8 * max(0, 8 - depth))
        self.levels: list[Level] = []
        self.is_repeated = np.zeros(len(data), bool)

    def add(self, suffixes: np.ndarray) -> None:
        """Index a batch, flag both suffixes of each match, and merge levels of equal size."""
        new_level = self._sorted(suffixes)
        for level in self.levels:
            _, matches = self._scan(new_level, level)
            has_match = matches >= 0
            self.is_repeated[new_level.suffixes[has_match]] = True
            self.is_repeated[matches[has_match]] = True
            new_level = Level(
                new_level.suffixes[~has_match], new_level.heads[~has_match], 1
            )
        while self.levels and self.levels[-1].n_batches == new_level.n_batches:
            new_level = self._merged(self.levels.pop(), new_level)
        self.levels.append(new_level)

    def _sorted(self, suffixes: np.ndarray) -> Level:
        """Build a batch's deduplicated suffix array, flagging adjacent matches as repeated."""
        suffixes = suffixes[np.argsort(self._eights[suffixes].astype(np.uint64))]
        suffixes = suffixes[np.argsort(self._prefixes[suffixes], kind="stable")]
        runs = arrays.run_offsets(self._prefixes[suffixes])
        self.is_repeated[suffixes[np.repeat(np.diff(runs) > 1, np.diff(runs))]] = True
        unique_suffixes = suffixes[runs[:-1]]
        return Level(
            unique_suffixes, self._eights[unique_suffixes] >> self._beyond_depth, 1
        )

    def _scan(self, new_level: Level, level: Level) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan two levels, returning each new suffix's rank in ``level`` and its match or -1.

        Suffixes are compared by ``heads`` first. The text is only read to break ties, using
        binary search.
        """
        low = np.searchsorted(level.heads, new_level.heads, "left")
        high = np.searchsorted(level.heads, new_level.heads, "right")
        matches = np.full(len(low), -1)
        tied = np.flatnonzero(low < high)
        for start in range(0, len(tied), _SCAN_SUFFIXES):
            pending = tied[start : start + _SCAN_SUFFIXES]
            while len(pending):
                mid = (low[pending] + high[pending]) // 2
                new_prefixes = self._prefixes[new_level.suffixes[pending]]
                mid_prefixes = self._prefixes[level.suffixes[mid]]
                is_greater = new_prefixes > mid_prefixes
                is_equal = new_prefixes == mid_prefixes
                low[pending[is_greater]] = mid[is_greater] + 1
                high[pending[~is_greater]] = mid[~is_greater]
                matches[pending[is_equal]] = level.suffixes[mid[is_equal]]
                pending = pending[~is_equal & (low[pending] < high[pending])]
        return high, matches

    def _merged(self, older: Level, newer: Level) -> Level:
        ranks, _ = self._scan(newer, older)
        return Level(
            np.insert(older.suffixes, ranks, newer.suffixes),
            np.insert(older.heads, ranks, newer.heads),
            older.n_batches + newer.n_batches,
        )
