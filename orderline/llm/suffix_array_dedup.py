"""Byte-level exact substring deduplication, using multi-level suffix arrays per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderline.llm import arrays
from orderline.llm.passages import (
    RepeatSearch,
    ShardingConfig,
    Spans,
    remove_repeats,
    remove_byte_ranges,
)
from orderline.llm.suffix_levels import SuffixLevels
from orderline.llm.symbols import Bytes


def _find_long_matches(
    passages: pa.Array, _doc_ids: np.ndarray, min_bytes: int, batch_suffixes: int
) -> Spans:
    """Find a shard's duplicate spans by indexing its suffixes in batches.

    Suffixes shorter than ``min_bytes`` cannot match and are skipped.
    """
    text = Bytes(passages)
    n_suffixes = np.diff(text.offsets) - min_bytes + 1
    suffixes = arrays.expand_ranges(text.offsets[:-1], n_suffixes)
    index = SuffixLevels(text.data, min_bytes)
    for start in range(0, len(suffixes), batch_suffixes):
        index.add(suffixes[start : start + batch_suffixes])
    is_repeated = index.is_repeated[suffixes]
    rows = arrays.segment_ids(n_suffixes)[is_repeated]
    starts = suffixes[is_repeated] - text.offsets[rows]
    return Spans(*arrays.merge_spans(rows, starts, starts + min_bytes))


def _remove_byte_spans(
    texts: pa.Array, text: Bytes, spans: Spans
) -> dict[str, pa.Array]:
    n_removed = np.bincount(spans.rows, spans.stops - spans.starts, len(texts)).astype(
        np.int64
    )
    return {
        "kept_bytes": remove_byte_ranges(texts.fill_null(b""), spans),
        "n_bytes": pa.array(np.diff(text.offsets)),
        "n_removed": pa.array(n_removed),
    }


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    batch_suffixes: int = 1 << 17,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the original input and never cross document boundaries. Each shard is
    indexed in batches of ``batch_suffixes`` suffixes: a batch is sorted into a suffix array and
    merge-scanned against the existing levels, then levels of equal size are merged. See
    :mod:`orderline.llm.passages` for the sharding scheme.

    Returns every row with binary ``kept_bytes`` in place of ``text``, since a removal may split a
    multi-byte character, plus the original ``n_bytes``, ``n_removed``, and ``removed_spans`` as
    byte offsets. Columns with these names are replaced; all others pass through. Null text is
    treated as empty, and texts of any length are searched in full. Ids are ignored and may be null
    or duplicated; a duplicate row counts as another occurrence. Empty input returns an empty
    DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    search = RepeatSearch(
        symbols=Bytes,
        window=min_bytes,
        gram=min(32, (min_bytes + 1) // 2),
        keeps_first=False,
        find=partial(
            _find_long_matches, min_bytes=min_bytes, batch_suffixes=batch_suffixes
        ),
        cut=_remove_byte_spans,
        columns="kept_bytes binary, n_bytes long, n_removed long",
    )
    return remove_repeats(docs, search, sharding)
