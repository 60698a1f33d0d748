"""Word-level substring deduplication across documents, using one FM-index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.llm.fm_index import FMIndex
from orderline.llm.passages import (
    RepeatSearch,
    ShardingConfig,
    Spans,
    remove_repeats,
    remove_byte_ranges,
)
from orderline.llm.symbols import Words


def _find_earlier_matches(
    passages: pa.Array, doc_ids: np.ndarray, min_words: int
) -> Spans:
    """Build a word-level FM-index of a shard's passages and query it with the same passages."""
    words = pc.ascii_split_whitespace(passages.view(pa.string()))
    symbols = (
        words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    offsets = words.offsets.to_numpy().astype(np.int64)
    _, doc_ranks = np.unique(doc_ids, return_inverse=True)
    index = FMIndex(symbols, offsets, doc_ranks)
    return Spans(*index.long_matches(symbols, offsets, doc_ranks, min_words))


def _remove_word_spans(
    texts: pa.Array, words: Words, spans: Spans
) -> dict[str, pa.Array]:
    """Remove each word span and its trailing whitespace (leading, if the span ends the text)."""
    n_words = np.diff(words.offsets)
    first_word = words.offsets[spans.rows] + spans.starts
    last_word = words.offsets[spans.rows] + spans.stops - 1
    is_at_end = spans.stops == n_words[spans.rows]
    starts = np.where(
        is_at_end & (spans.starts > 0),
        words.stops[first_word - 1],
        words.starts[first_word],
    )
    stops = np.where(
        is_at_end, words.stops[last_word], words.starts.take(last_word + 1, mode="clip")
    )
    text_starts = words.text_starts[spans.rows]
    n_removed = np.bincount(spans.rows, spans.stops - spans.starts, len(texts)).astype(
        np.int64
    )
    deduped = remove_byte_ranges(
        texts, Spans(spans.rows, starts - text_starts, stops - text_starts)
    )
    return {
        "text": deduped,
        "n_words": pa.array(n_words),
        "n_removed": pa.array(n_removed),
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    The earliest document keeps its copy. Words are split on ASCII whitespace and compared exactly.
    Matches are computed on the original input, not on the text left after removal. Each shard
    builds an FM-index, computes matching statistics by backward search, and reports the spans that
    meet the threshold. See :mod:`orderline.llm.passages` for the sharding scheme.

    Returns every row with the remaining ``text`` (whitespace preserved), the original ``n_words``,
    ``n_removed``, and ``removed_spans`` as word offsets. Columns with these names are replaced;
    all others pass through. Null text stays null and has zero words, and texts of any length are
    searched in full. Rows with the same id are not matched against each other, and null ids sort
    last. Empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    search = RepeatSearch(
        symbols=Words,
        window=min_words,
        gram=min(6, (min_words + 1) // 2),
        keeps_first=True,
        find=partial(_find_earlier_matches, min_words=min_words),
        cut=_remove_word_spans,
        columns="text binary, n_words long, n_removed long",
    )
    return remove_repeats(docs, search, sharding).withColumn(
        "text", col("text").cast("string")
    )
