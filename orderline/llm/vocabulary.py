"""Vocabulary that maps corpus words to token ids for a language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from orderline.llm import arrays
from orderline.llm.symbols import Words
from orderline.llm.workers import map_slices
from orderline.workspace import materialize, release_materialized

# Character classes that define a word's shape. Any other byte is treated as a lowercase letter.
_CHAR_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\"'(),-.:;?",
    b"!#$%&*+/<=>@[\\]^_`{|}~" + bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
]
_CHAR_CLASS_BITS = np.ones(256, np.uint8)
_CHAR_CLASS_BITS[list(b" \t\n\v\f\r")] = 0
for _place, _members in enumerate(_CHAR_CLASSES, start=1):
    _CHAR_CLASS_BITS[list(_members)] = 1 << _place

# A word's shape also encodes its length bucket. These are the bucket boundaries, in bytes.
_WORD_LENGTH_THRESHOLDS = [4, 8, 24]

START_TOKEN_ID = 0
FIRST_WORD_ID = 1 + (len(_WORD_LENGTH_THRESHOLDS) + 1) * (2 << len(_CHAR_CLASSES))


@dataclass(frozen=True)
class Vocabulary:
    """The 64-bit ``hashes`` of in-vocabulary words and the training ``counts`` of all tokens.

    Token 0 is the start token. The next ids represent out-of-vocabulary (OOV) words by shape, so an
    unseen word like ``SHOUTING!!`` still gets a low probability. In-vocabulary words follow, in
    descending order of frequency.
    """

    hashes: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.hashes)

    def tokens(self, words: Words) -> np.ndarray:
        """Return the token id of each word."""
        indices = self._places.get_indexer(words.hashes().view(np.int64))
        return np.where(indices < 0, _get_oov_token_ids(words), FIRST_WORD_ID + indices)


def _get_oov_token_ids(words: Words) -> np.ndarray:
    class_masks = np.bitwise_or.reduceat(
        _CHAR_CLASS_BITS.take(words.data), words.starts
    )
    sizes = words.stops - words.starts
    return (
        1
        + class_masks.astype(np.int64) * (len(_WORD_LENGTH_THRESHOLDS) + 1)
        + sum(sizes >= threshold for threshold in _WORD_LENGTH_THRESHOLDS)
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    occurrences = pa.table(
        {"hash": words.hashes().view(np.int64), "shape": _get_oov_token_ids(words)}
    )
    word_counts = occurrences.group_by(["hash", "shape"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    word_counts = word_counts.rename_columns(["hash", "shape", "count"])
    yield from word_counts.to_batches()
    n_texts = np.count_nonzero(np.diff(words.offsets))
    yield pa.record_batch([[0], [START_TOKEN_ID], [n_texts]], schema=word_counts.schema)


def build_vocabulary(trusted_docs: DataFrame, vocab_size: int) -> Vocabulary:
    """Build a vocabulary of the most frequent words, with at most ``vocab_size`` tokens in total.

    Words that occur only once stay OOV, which lets the model estimate the frequency of each shape.
    """
    partial_counts = map_slices(
        trusted_docs.select("text"), _count_words, "hash long, shape long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("hash", "shape").agg(F.sum("count").alias("count"))
    )
    frequent_words = word_counts.where(
        (col("count") > 1) & (col("shape") != START_TOKEN_ID)
    )
    top_words = (
        frequent_words.orderBy(desc("count"), "hash")
        .limit(vocab_size - FIRST_WORD_ID)
        .toArrow()
    )
    counts = np.concatenate(
        [np.zeros(FIRST_WORD_ID, np.int64), top_words["count"].to_numpy()]
    )
    for shape, count in word_counts.groupBy("shape").sum("count").collect():
        counts[shape] = count
    release_materialized(word_counts)
    np.subtract.at(counts, top_words["shape"].to_numpy(), top_words["count"].to_numpy())
    return Vocabulary(top_words["hash"].to_numpy(), counts)


def build_trigrams(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a (3, n_words) array of the token trigram ending at it."""
    words = Words(texts)
    rows = arrays.segment_ids(np.diff(words.offsets))
    positions = np.arange(len(rows)) + 2 * rows + 2
    padded = np.full(len(rows) + 2 * len(texts), START_TOKEN_ID)
    padded[positions] = vocabulary.tokens(words)
    return rows, np.stack(
        [padded[positions - 2], padded[positions - 1], padded[positions]]
    )
