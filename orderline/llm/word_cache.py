"""Per-word token id cache. Most words in a corpus are repeats and need not be re-encoded."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderline.llm import arrays


class WordCache:
    """Cache of word encodings backed by two Arrow arrays, using a fifth of the memory of a dict.

    When it exceeds ``max_bytes``, all words except those in the latest lookup are evicted.
    """

    def __init__(self, encode: Callable[[str], bytes], max_bytes: int = 24 << 20):
        self.encode, self.max_bytes = encode, max_bytes
        self.words = pa.array([], pa.string())
        self.encoded = pa.array([], pa.binary())

    def of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the encoding of each word. Only cache misses are encoded, once each."""
        dict_array = words.dictionary_encode()
        lookup_indices = pc.index_in(self.words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[lookup_indices.drop_null()] = np.flatnonzero(
            lookup_indices.is_valid()
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        new_encodings = pa.array(
            map(self.encode, misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self.words = pa.concat_arrays([self.words, misses])
        self.encoded = pa.concat_arrays([self.encoded, new_encodings])
        encodings = self.encoded.take(cache_indices)
        if self.words.nbytes + self.encoded.nbytes > self.max_bytes:
            self.words, self.encoded = dict_array.dictionary, encodings
        return encodings.take(dict_array.indices)


def to_id_lists(encoded: Sequence[bytes]) -> pa.ListArray:
    """Convert byte strings of packed int32 ids (the cache format) to an Arrow list array."""
    offsets = arrays.sizes_to_offsets([len(ids) // 4 for ids in encoded])
    return arrays.to_list_array(np.frombuffer(b"".join(encoded), np.int32), offsets)
