"""Small vectorised building blocks for the work inside one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Odd multipliers with well spread bits, those of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits, of which the high ones are the best."""
    mixed = values.astype(np.uint64, copy=False) * _GOLDEN
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every run of ``width`` values by doubling. The two halves combined may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values."""
    factors = iter(hash64(np.arange(1, 65)) | np.uint64(1))
    return hash64(
        rolling_reduce(values, width, lambda left, right: left * next(factors) + right)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All the numbers of some ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each offset and the next; an empty part sums to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label with the positions that have it, in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(labels[order])
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield int(labels[order[start]]), order[start:stop]


def find(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The position of each value in a sorted array, or -1."""
    if not len(ascending):
        return np.full(len(values), -1)
    places = np.searchsorted(ascending, values).clip(max=len(ascending) - 1)
    return np.where(ascending[places] == values, places, -1)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of a row that overlap or touch, and sort them by row and start."""
    base = rows.astype(np.int64) << 32
    opens = np.sort(base + starts)
    closes = np.sort(base + stops)
    is_gap = np.ones(len(opens) + 1, bool)
    is_gap[1:-1] = opens[1:] > closes[:-1]
    opens = opens[is_gap[:-1]]
    closes = closes[is_gap[1:]]
    return opens >> 32, opens & 0xFFFFFFFF, closes & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list for each stretch between two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length for a shuffle.

    Each byte position of a column is coded apart, so small and skewed numbers take few bits.
    """
    unsigned = [column.astype("<u8") for column in columns]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in unsigned
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        len(columns[0]) * sum(widths)
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(unsigned, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """The columns given to :func:`pack`, as the rows of one array."""
    widths = packed[1 : 1 + packed[0]]
    content = np.frombuffer(zstandard.decompress(packed[1 + len(widths) :]), np.uint8)
    planes = content.reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for column, width, first in zip(columns, widths, sizes_to_offsets(list(widths))):
        for place in range(width):
            column[:, place] = planes[first + place]
    return columns.view("<i8")[:, :, 0]
