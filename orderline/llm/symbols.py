"""Flattened views of a batch of texts as a single sequence of symbols (bytes or words)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderline.llm.arrays import expand_ranges, hash64, sizes_to_offsets


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offset of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    return _to_binary_array(
        data[expand_ranges(starts, stops - starts)], sizes_to_offsets(stops - starts)
    )


class Bytes:
    """The UTF-8 bytes of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    # Sized so that arrays with one value per symbol still fit in the CPU cache.
    slice_bytes = 96 << 10

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = _get_bytes_and_offsets(texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte, which is simply its value."""
        return self.data.astype(np.uint64)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Return the text of each byte range."""
        return _extract_byte_ranges(self.data, starts, stops)

    def parts(self, offsets: np.ndarray) -> pa.BinaryArray:
        """Return zero-copy slices of the text between consecutive offsets."""
        return _to_binary_array(self.data, offsets)


class Words:
    """The words of a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``.

    Words are split on ASCII whitespace. Word ``j`` is ``data[starts[j]:stops[j]]``, and text ``i``
    starts at ``data[text_starts[i]]``.
    """

    slice_bytes = 512 << 10

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()), b"", b" ", null_handling="replace"
        )
        self.data, byte_offsets = _get_bytes_and_offsets(padded)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.text_starts = byte_offsets[:-1] + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read_blocks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return blocks[starts] << (8 * (starts + 8 - stops).clip(min=0)).astype(
                np.uint64
            )

        sizes = self.stops - self.starts
        hashes = hash64(read_blocks(self.starts, self.stops).byteswap()) + sizes.astype(
            np.uint64
        )
        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        block_idx = expand_ranges(np.ones_like(long_words), n_tail_blocks)
        word_idx = np.repeat(long_words, n_tail_blocks)
        tail_hashes = hash64(
            read_blocks(
                self.starts[word_idx] + 8 * block_idx, self.stops[word_idx]
            ).byteswap()
            + hash64(block_idx)
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Return the text of each word range."""
        return _extract_byte_ranges(
            self.data, self.starts[starts], self.stops[stops - 1]
        )
