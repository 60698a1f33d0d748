"""Partition a corpus into index shards so that duplicate text is co-located in one shard.

With arbitrary partitioning, every shard's index would have to be queried with the whole corpus,
which is quadratic. This module partitions by content instead:

1. Each window of the minimum match length gets a *minimizer* (anchor), its smallest n-gram hash
   (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
   Equal windows have equal minimizers. Consecutive windows that share one form a *passage*.
2. Minimizers are counted. Text with a unique minimizer cannot match, so it is not shuffled.
3. A minimizer with many distinct passages, as in a common line, is a *hot key*. Its windows are
   rekeyed by their full content and counted again, so shard size does not grow with the corpus.
4. The remaining passages are shuffled by key to shards, where the caller's index finds matches.
   Passages are deduplicated before and after that shuffle to limit skew from exact copies.

Hashes are only used for partitioning. Duplicates are always confirmed against the text itself.

Documents are shuffled once, into blocks of bounded size that every step reuses.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderline.llm import arrays
from orderline.llm.columns import quoted
from orderline.llm.symbols import Bytes, Words
from orderline.llm.workers import release_memory, ship_package, iter_slice_bounds
from orderline.session import estimate_task_count

_KEY_BITS, _VARIANT_BITS = 46, 16
_MAX_ID = np.iinfo(np.int64).max

_KEY_COUNTS_DDL = "bucket int, block int, entries array<long>"
_KEY_FLAGS_DDL = "block int, verdicts array<long>"
# ``echoes`` holds the relative offsets of other occurrences of the passage in the same document.
_SPAN_DDL = "block int, row int, start int, stop int, echoes array<int>"
_PASSAGE_DDL = f"{_SPAN_DDL}, key long, doc_id long, passage binary"
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(["block", "row", "start", "stop"], pa.int32())
    | {"echoes": pa.list_(pa.int32())}
)
_PASSAGE_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("key", pa.int64()),
        ("doc_id", pa.int64()),
        ("passage", pa.binary()),
    ]
)


class Spans(NamedTuple):
    """Symbol ranges, where ``rows`` holds the index of the text or passage containing each."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound per-task memory. They do not affect results."""

    block_bytes: int = 16 << 20
    shard_bytes: int = 8 << 20
    crowd: int = 1024


@dataclass(frozen=True)
class RepeatSearch:
    """Match criteria and callbacks for finding and removing duplicate spans.

    ``find`` takes a shard's passages and their document ids, and returns the duplicate spans.
    ``cut`` takes texts, their symbols and their merged spans, and returns ``columns``.
    With ``keeps_first``, text is a duplicate only if it occurs in a document with a smaller id.
    """

    symbols: type[Bytes] | type[Words]
    window: int
    gram: int
    keeps_first: bool
    find: Callable[[pa.Array, np.ndarray], Spans]
    cut: Callable[[pa.Array, Bytes | Words, Spans], dict[str, pa.Array]]
    columns: str


class _Passages(NamedTuple):
    """Runs of consecutive windows, each starting at symbol offset ``first`` in the slice."""

    keys: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray

    def among(self, keys: np.ndarray) -> "_Passages":
        mask = arrays.find(keys, self.keys) >= 0
        return _Passages(*(column[mask] for column in self))


def _high_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (arrays.hash64(hashes) >> np.uint64(64 - n_bits)).astype(np.int64)


class _HashedSlice:
    """N-gram hashes and minimizers for a slice of a block's texts."""

    def __init__(self, texts: pa.Array, first_row: int, search: RepeatSearch):
        self.symbols = search.symbols(texts)
        self.first_row = first_row
        self.window = search.window
        self.grams = arrays.rolling_hash(self.symbols.hashes(), search.gram)
        self.grams_per_window = search.window - search.gram + 1
        self.anchors = arrays.rolling_reduce(
            self.grams, self.grams_per_window, np.minimum
        )

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each symbol position."""
        return np.searchsorted(self.symbols.offsets, positions, "right") - 1

    def passages(self) -> _Passages:
        """Group consecutive windows by minimizer, splitting the long runs of periodic text."""
        minimizers = self.anchors
        offsets = self.symbols.offsets
        ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([arrays.run_offsets(minimizers), offsets, ends])
        )
        sizes = np.diff(boundaries)
        starts = boundaries[:-1][sizes > 0]
        sizes = sizes[sizes > 0]
        in_bounds = starts < ends[self.rows(starts)]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]

        max_windows = self.grams_per_window
        n_parts = -(-sizes // max_windows)
        part_offsets = max_windows * arrays.expand_ranges(
            np.zeros_like(starts), n_parts
        )
        starts = np.repeat(starts, n_parts) + part_offsets
        sizes = (np.repeat(sizes, n_parts) - part_offsets).clip(max=max_windows)
        return _Passages(_high_bits(minimizers[starts], _KEY_BITS), starts, sizes)

    def recurring_keys(self) -> np.ndarray:
        """Return the sorted keys of minimizers that occur more than once, even in one passage."""
        padded = np.pad(self.anchors, self.grams_per_window - 1)
        rolling_max = arrays.rolling_reduce(padded, self.grams_per_window, np.maximum)[
            : len(self.grams)
        ]
        keys = np.sort(_high_bits(self.grams[self.grams == rolling_max], _KEY_BITS))
        return keys[1:][keys[1:] == keys[:-1]]

    def content_hashes(
        self, starts: np.ndarray, n_windows: np.ndarray, n_bits: int
    ) -> np.ndarray:
        """Hash the full text of each passage."""
        if not len(starts):
            return starts
        prefix_sums = np.cumsum(self.grams)
        ends = starts + n_windows + self.grams_per_window - 2
        return _high_bits(
            prefix_sums[ends] - prefix_sums[starts] + self.grams[starts], n_bits
        )

    def single_windows(self, passages: _Passages) -> _Passages:
        """Explode passages into single-window passages keyed by content hash."""
        starts = arrays.expand_ranges(passages.first, passages.n_windows)
        ones = np.ones_like(starts)
        return _Passages(self.content_hashes(starts, ones, _KEY_BITS), starts, ones)


def _iter_slices(block: pa.Table, search: RepeatSearch) -> Iterator[_HashedSlice]:
    texts = block["text"].combine_chunks()
    for start, stop in iter_slice_bounds(texts, search.symbols.slice_bytes):
        yield _HashedSlice(texts[start:stop], start, search)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that row order is deterministic across steps and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _bucket_width(n_buckets: int) -> int:
    return -(-(1 << _KEY_BITS) // n_buckets)


def _count_keys(
    block: pa.Table, variants: list[np.ndarray], n_buckets: int
) -> pa.Table:
    """Bucket a block's distinct (key, variant) pairs, setting the low bit on duplicated pairs."""
    sorted_variants = np.sort(np.concatenate([np.empty(0, np.int64), *variants]))
    runs = arrays.run_offsets(sorted_variants)
    entries = sorted_variants[runs[:-1]] << 1 | (np.diff(runs) > 1)
    buckets = (entries >> (_VARIANT_BITS + 1)) // _bucket_width(n_buckets)
    offsets = arrays.run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "entries": arrays.to_list_array(entries, offsets),
        }
    )


def _count_anchors(block: pa.Table, search: RepeatSearch, n_buckets: int) -> pa.Table:
    """Count a block's passages. Those that may self-match, such as periodic text, count twice."""
    variants = []
    for hashed in _iter_slices(block, search):
        passages = hashed.passages()
        recurring = (
            [] if search.keeps_first else [passages.among(hashed.recurring_keys())]
        )
        for keys, *extent in [passages, *recurring]:
            variants.append(
                keys << _VARIANT_BITS | hashed.content_hashes(*extent, _VARIANT_BITS)
            )
    return _count_keys(block, variants, n_buckets)


def _flag_shared_keys(key_counts: pa.Table, hot_key_threshold: int) -> pa.Table:
    """Return each block's shared keys within one bucket, setting the low bit on hot keys."""
    entries = pc.list_flatten(key_counts["entries"]).to_numpy()
    sizes = pc.list_value_length(key_counts["entries"]).to_numpy()
    order = np.argsort(entries)
    entries = entries[order]
    blocks = np.repeat(key_counts["block"].to_numpy(), sizes)[order]
    keys = entries >> (_VARIANT_BITS + 1)
    runs = arrays.run_offsets(keys)
    is_shared = np.repeat(
        arrays.segment_sums(1 + (entries & 1), runs) > 1, np.diff(runs)
    )
    n_variants = np.diff(np.searchsorted(arrays.run_offsets(entries >> 1), runs))
    key_flags = (keys << 1 | np.repeat(n_variants > hot_key_threshold, np.diff(runs)))[
        is_shared
    ]
    order = np.argsort(blocks[is_shared])
    blocks = blocks[is_shared][order]
    offsets = arrays.run_offsets(blocks)
    return pa.table(
        {
            "block": blocks[offsets[:-1]],
            "verdicts": arrays.to_list_array(key_flags[order], offsets),
        }
    )


def _split_shared_and_hot_keys(key_flags: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flagged = np.sort(pc.list_flatten(key_flags["verdicts"]).to_numpy())
    return flagged[flagged & 1 == 0] >> 1, flagged[flagged & 1 == 1] >> 1


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine passage batches into tables of roughly ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch.cast(_PASSAGE_SCHEMA))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    yield pa.Table.from_batches(buffer, _PASSAGE_SCHEMA)


def _deduplicate_passages(
    passages: pa.Table, keep_first: bool
) -> tuple[pa.Table, pa.Table]:
    """Return the passages to index, sorted by key, and those that are exact duplicates."""
    if not len(passages):
        return passages, passages
    passages = passages.combine_chunks().sort_by(
        [("key", "ascending"), ("passage", "ascending"), ("doc_id", "ascending")]
    )
    texts = passages["passage"]
    is_first = np.concatenate([[True], pc.not_equal(texts[1:], texts[:-1]).to_numpy()])
    if keep_first:
        doc_ids = passages["doc_id"].to_numpy()
        is_duplicate = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
        return passages.filter(~is_duplicate), passages.filter(is_duplicate)
    is_unique = (
        is_first
        & np.append(is_first[1:], True)
        & passages["echoes"].is_null().to_numpy()
    )
    return passages.filter(is_first), passages.filter(~is_unique)


def _merged(spans: pa.Table) -> Spans:
    """Expand spans to all their occurrences in ``echoes`` and merge them into maximal ranges."""
    repeat_offsets = spans["echoes"].combine_chunks()
    indices = np.append(np.arange(len(spans)), repeat_offsets.value_parent_indices())
    shifts = np.append(np.zeros(len(spans), np.int64), repeat_offsets.flatten())
    rows, starts, stops = (
        spans[name].to_numpy()[indices] for name in ("row", "start", "stop")
    )
    return Spans(*arrays.merge_spans(rows, starts + shifts, stops + shifts))


def _deduplicate_within_rows(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return one index per distinct passage in a row, and its duplicates' relative offsets."""
    group_keys = rows << 32 | texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_keys, kind="stable")
    runs = arrays.run_offsets(group_keys[order])
    distinct_idx = order[runs[:-1]]
    distances = starts[order] - starts[distinct_idx].repeat(np.diff(runs))
    offsets = pa.array(runs - np.arange(len(runs)), pa.int32())
    is_unique = pa.array(np.diff(runs) == 1)
    return distinct_idx, pa.ListArray.from_arrays(
        offsets, distances[distances != 0], mask=is_unique
    )


def _extract_candidates(
    block: pa.Table, key_flags: pa.Table, search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the location and text of every passage in a block that has a shared key."""
    shared_keys, hot_keys = _split_shared_and_hot_keys(key_flags)
    block_id = block["block"][0]
    doc_ids = block["doc_id"].to_numpy()
    for hashed in _iter_slices(block, search):
        passages = hashed.passages()
        windows = hashed.single_windows(passages.among(hot_keys))
        candidates = zip(passages.among(shared_keys), windows.among(shared_keys))
        keys, positions, n_windows = map(np.concatenate, candidates)
        rows = hashed.rows(positions)
        sizes = n_windows + search.window - 1
        starts = positions - hashed.symbols.offsets[rows]
        rows += hashed.first_row
        texts = hashed.symbols.excerpts(positions, positions + sizes)
        idx, repeat_offsets = _deduplicate_within_rows(texts, rows, starts)
        span_columns = [
            pa.repeat(block_id, len(idx)),
            rows[idx],
            starts[idx],
            (starts + sizes)[idx],
            repeat_offsets,
        ]
        content_columns = [keys[idx], doc_ids[rows[idx]], texts.take(idx)]
        yield pa.record_batch(span_columns + content_columns, _PASSAGE_SCHEMA.names)


def _emit_block_candidates(
    block: pa.Table, key_flags: pa.Table, search: RepeatSearch, sharding: ShardingConfig
) -> pa.Table:
    """Return a block's deduplicated candidate passages, plus duplicate spans with null text."""
    release_memory()
    deduplicated = _PASSAGE_SCHEMA.empty_table()
    span_tables = []
    for batch in _coalesce_batches(
        _extract_candidates(_sort_block(block), key_flags, search), sharding.block_bytes
    ):
        deduplicated, duplicates = _deduplicate_passages(
            pa.concat_tables([deduplicated, batch]), search.keeps_first
        )
        spans = _merged(duplicates)
        block_id = block["block"][0]
        n_spans = len(spans.rows)
        keys = _high_bits(spans.rows << 32 | block_id.as_py(), _KEY_BITS)
        nulls = pa.nulls(n_spans)
        columns = [pa.repeat(block_id, n_spans), *spans, nulls, keys, nulls, nulls]
        span_tables.append(
            pa.table(columns, _PASSAGE_SCHEMA.names).cast(_PASSAGE_SCHEMA)
        )
    return pa.concat_tables([deduplicated, *span_tables])


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch, sharding: ShardingConfig
) -> Iterator[pa.RecordBatch]:
    """Split passages, already sorted by key, into shards and yield each shard's duplicate spans."""

    def find_duplicates(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(shard):
            matches = search.find(
                shard["passage"].combine_chunks(), shard["doc_id"].to_numpy()
            )
            block, row, start = (shard[i].to_numpy()[matches.rows] for i in range(3))
            repeat_offsets = shard["echoes"].combine_chunks().take(matches.rows)
            columns = [
                block,
                row,
                start + matches.starts,
                start + matches.stops,
                repeat_offsets,
            ]
            yield pa.record_batch(columns, _SPAN_SCHEMA.names).cast(_SPAN_SCHEMA)

    release_memory()
    pending = _PASSAGE_SCHEMA.empty_table()
    for batch in _coalesce_batches(batches, sharding.shard_bytes):
        has_text = pc.field("passage").is_valid()
        shard = pa.concat_tables([pending, batch.filter(has_text)])
        shard, duplicates = _deduplicate_passages(shard, search.keeps_first)
        known_duplicates = pa.concat_tables([duplicates, batch.filter(~has_text)])
        yield from known_duplicates.select(_SPAN_SCHEMA.names).to_batches()
        keys = shard["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys.max(initial=0))
        yield from find_duplicates(shard[:last_key_start])
        pending = shard[last_key_start:]
    yield from find_duplicates(pending)
    release_memory()


def _remove_block_repeats(
    block: pa.Table, duplicates: pa.Table, search: RepeatSearch
) -> pa.Table:
    block = _sort_block(block)
    spans = _merged(duplicates)
    tables = []
    texts = block["text"].combine_chunks()
    for start, stop in iter_slice_bounds(texts, Words.slice_bytes):
        offsets = np.searchsorted(spans.rows, np.arange(start, stop + 1))
        rows, starts, stops = (column[offsets[0] : offsets[-1]] for column in spans)
        slice_texts = texts[start:stop]
        columns = search.cut(
            slice_texts, search.symbols(slice_texts), Spans(rows - start, starts, stops)
        )
        ranges = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        columns["removed_spans"] = arrays.to_list_array(ranges, offsets - offsets[0])
        tables.append(pa.table({**columns, "others": block["others"][start:stop]}))
    return pa.concat_tables(tables)


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, sharding: ShardingConfig
) -> DataFrame:
    """Remove the duplicate spans found by ``search`` and return one row per document.

    Each row has ``search.columns``, ``removed_spans`` with the ``start`` and ``stop`` of each
    maximal run of duplicate symbols, and the remaining columns of ``docs`` except ``text``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 64)).first()[0] or 0
    n_blocks = estimate_task_count(spark, n_bytes, sharding.block_bytes)
    result_schema = StructType.fromDDL(
        f"{search.columns}, removed_spans array<struct<start: long, stop: long>>"
    )
    passthrough_columns = [
        name
        for name in docs.columns
        if name.lower() not in ["text", *result_schema.names]
    ]
    blocked_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc_id"),
        col("text").cast("binary"),
        struct(*map(quoted, passthrough_columns)).alias("others"),
    )

    def group_by(df: DataFrame, column: str = "block") -> GroupedData:
        return df.repartitionById(n_blocks, column).groupBy(column)

    def flag_keys(key_counts: DataFrame) -> DataFrame:
        buckets = group_by(key_counts, "bucket")
        return buckets.applyInArrow(
            lambda bucket: _flag_shared_keys(bucket, sharding.crowd), _KEY_FLAGS_DDL
        )

    def cogroup_with_blocks(
        df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        return group_by(blocked_docs).cogroup(group_by(df)).applyInArrow(func, schema)

    def count_minimizers(block: pa.Table) -> pa.Table:
        return _count_anchors(block, search, n_blocks)

    def count_hot_windows(block: pa.Table, key_flags: pa.Table) -> pa.Table:
        _, hot_keys = _split_shared_and_hot_keys(key_flags)
        slices = _iter_slices(block, search) if len(hot_keys) else []
        windows = (
            hashed.single_windows(hashed.passages().among(hot_keys))
            for hashed in slices
        )
        return _count_keys(
            block, [batch.keys << _VARIANT_BITS for batch in windows], n_blocks
        )

    minimizer_flags = flag_keys(
        group_by(blocked_docs).applyInArrow(count_minimizers, _KEY_COUNTS_DDL)
    )
    window_flags = flag_keys(
        cogroup_with_blocks(minimizer_flags, count_hot_windows, _KEY_COUNTS_DDL)
    )
    passages = cogroup_with_blocks(
        minimizer_flags.union(window_flags),
        lambda block, key_flags: _emit_block_candidates(
            block, key_flags, search, sharding
        ),
        _PASSAGE_DDL,
    )
    duplicates = (
        passages.repartition(n_blocks, "key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: _search_shards(batches, search, sharding), _SPAN_DDL
        )
    )
    schema = StructType([*result_schema, blocked_docs.schema["others"]])
    arrow_schema = to_arrow_schema(schema)
    deduplicated = cogroup_with_blocks(
        duplicates,
        lambda block, spans: _remove_block_repeats(block, spans, search).cast(
            arrow_schema
        ),
        schema,
    )
    return deduplicated.select("others.*", *result_schema.names)


def remove_byte_ranges(texts: pa.Array, ranges: Spans) -> pa.BinaryArray:
    """Remove the given sorted byte ranges from each text. Nulls are preserved."""
    values = texts.to_pylist()
    for row, idx in arrays.group_indices(ranges.rows):
        keep_starts, keep_stops = [0, *ranges.stops[idx].tolist()], [
            *ranges.starts[idx].tolist(),
            None,
        ]
        values[row] = b"".join(
            values[row][start:stop] for start, stop in zip(keep_starts, keep_stops)
        )
    return pa.array(values, pa.binary())
