"""Tests for word- and byte-level deduplication against a brute-force sliding-window reference."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderline.llm import arrays
from orderline.llm.fm_index import FMIndex, WaveletTree
from orderline.llm.passages import ShardingConfig
from orderline.llm.substring_dedup import remove_repeated_passages
from orderline.llm.suffix_array_dedup import remove_repeated_bytes
from orderline.llm.suffix_levels import SuffixLevels
from orderline.llm.symbols import Words
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

# With these sizes, most shared anchors become hot keys and each task processes many shards.
TINY_SHARDING = ShardingConfig(block_bytes=60_000, shard_bytes=5_000, crowd=2)


def sliding_windows(symbols, width):
    return [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]


def outcome(symbols, width, is_duplicate):
    """Remove duplicate windows and return the retained symbols and the removed spans."""
    starts = [
        i
        for i, window in enumerate(sliding_windows(symbols, width))
        if is_duplicate(window)
    ]
    removed_mask = np.zeros(len(symbols), bool)
    for start in starts:
        removed_mask[start : start + width] = True
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removed_mask)), removed_mask.__getitem__
        )
        if is_removed
    ]
    return [s for s, is_removed in zip(symbols, removed_mask) if not is_removed], [
        (run[0], run[-1] + 1) for run in runs
    ]


def get_removed_spans(row):
    assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)
    return [tuple(span) for span in row.removed_spans]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    passage = generate_text(rng, 70)
    common_line = generate_text(rng, 9)
    original = generate_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 4,
        original.replace(" ", " \t"),
        "é" * 300,
    ]
    texts += [
        "ê" + "é" * 100 + "ê",
        "aé" + passage,
        "aĩ" + passage,
        passage[:199],
        passage[:200],
    ]
    texts += [" ".join(passage.split()[5:end]) for end in (17, 18)]
    for _ in range(25):
        edited = original.split(" ")
        edited[rng.randrange(len(edited))] = "edit"
        shared = rng.choice([passage, common_line])
        texts += [
            " ".join(edited),
            f"{generate_text(rng, 40)} {shared} {generate_text(rng, 40)}",
        ]
    texts += [
        generate_text(rng, 9) + f" p{n}," * n + generate_text(rng, 9)
        for n in range(38, 80, 3)
    ]
    texts += ["y" * 200, "z" * 201]
    intra_doc_repeat = generate_text(rng, 60)
    texts += [
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        f"{generate_text(rng, 30_000)} {passage}",
    ]
    ids = rng.sample(range(-20, 500), len(texts))
    duplicate_row = (900, generate_text(rng, 50))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (None, passage),
        (None, generate_text(rng, 20)),
    ]


@pytest.mark.parametrize(
    "sharding, width", [(ShardingConfig(), 13), (TINY_SHARDING, 13), (TINY_SHARDING, 3)]
)
def test_removes_passages_seen_in_earlier_documents(spark, rows, sharding, width):
    sort_key = lambda doc_id: float("inf") if doc_id is None else doc_id
    tokenize = lambda text: (text or "").encode().split()
    first_seen = defaultdict(lambda: float("inf"))
    for doc_id, text in rows:
        for window in sliding_windows(tokenize(text), width):
            first_seen[window] = min(first_seen[window], sort_key(doc_id))
    expected = [
        (
            i,
            len(tokenize(text)),
            *outcome(tokenize(text), width, lambda w: first_seen[w] < sort_key(i)),
        )
        for i, text in rows
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    actual = remove_repeated_passages(docs, width, sharding).collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, tokenize(r.text), get_removed_spans(r)) for r in actual],
        expected,
    )
    assert {(r.doc_id, r.text) for r in actual if not r.n_removed} <= set(rows)
    assert {(r.block, r.others, r["a.b`c"], r.source) for r in actual} == {
        (*["mine"] * 3, None)
    }


def test_removal_preserves_surrounding_whitespace(spark):
    texts = ["a b c", "x\na b c  y\n", "w\ta b c\n", " a b c z", "a b c"]
    actual = remove_repeated_passages(documents(spark, enumerate(texts)), min_words=3)
    assert [row.text for row in sorted(actual.collect())] == [
        "a b c",
        "x\ny\n",
        "w\n",
        " z",
        "",
    ]


@pytest.mark.parametrize(
    "sharding, width",
    [(ShardingConfig(), 200), (TINY_SHARDING, 200), (TINY_SHARDING, 7)],
)
def test_removes_all_occurrences_of_duplicate_byte_spans(spark, rows, sharding, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        bytes(window) for _, text in encoded for window in sliding_windows(text, width)
    )
    expected = [
        (
            doc_id,
            len(text),
            *outcome(text, width, lambda window: window_counts[bytes(window)] > 1),
        )
        for doc_id, text in encoded
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    actual = remove_repeated_bytes(
        docs, width, batch_suffixes=300, sharding=sharding
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.n_bytes, [*r.kept_bytes], get_removed_spans(r)) for r in actual],
        expected,
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert [
        row.n_removed for row in remove(documents(spark, [(1, None)])).collect()
    ] == [0]


@given(st.lists(st.integers(0, 300), min_size=1, max_size=150), st.data())
@settings(deadline=None)
def test_wavelet_tree_rank_and_range_minimum_queries(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    tree = WaveletTree(np.array(values))
    ranges = np.array([[start], [stop]])
    assert tree.minimum(ranges) == min(values[start:stop])
    low, high = tree.descend(np.array(values[:1]), ranges)
    assert high - low == values[start:stop].count(values[0])


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.lists(st.integers(1, 3), min_size=1)),
        min_size=1,
    ),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_backward_search_matches_exactly_the_windows_in_earlier_documents(
    passages, width
):
    doc_ids = np.array([doc_id for doc_id, _ in passages])
    symbols = np.concatenate([text for _, text in passages])
    offsets = arrays.sizes_to_offsets([len(text) for _, text in passages])
    matches = FMIndex(symbols, offsets, doc_ids).long_matches(
        symbols, offsets, doc_ids, width
    )
    expected = []
    for passage_idx, (doc_id, text) in enumerate(passages):
        earlier_windows = {
            w
            for other_id, other_text in passages
            if other_id < doc_id
            for w in sliding_windows(other_text, width)
        }
        expected += [
            (passage_idx, *span)
            for span in outcome(text, width, earlier_windows.__contains__)[1]
        ]
    assert list(zip(*arrays.merge_spans(*matches))) == expected


@given(
    st.lists(st.sampled_from([0, 32, 255]), min_size=12),
    st.integers(1, 12),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_suffix_levels_merge_as_binary_counter_stay_sorted_and_flag_duplicates(
    values, depth, batch_size
):
    all_windows = sliding_windows(values, depth)
    index = SuffixLevels(np.array(values, np.uint8), depth)
    for n_batches, start in enumerate(range(0, len(all_windows), batch_size), start=1):
        index.add(np.arange(len(all_windows))[start : start + batch_size])
        sizes = [level.n_batches for level in index.levels]
        assert sum(sizes) == n_batches and len(sizes) == n_batches.bit_count()
    windows_by_level = [
        [all_windows[i] for i in level.suffixes] for level in index.levels
    ]
    assert all(level == sorted(level) for level in windows_by_level)
    assert sorted(sum(windows_by_level, [])) == sorted(set(all_windows))
    repeated = [
        i for i, window in enumerate(all_windows) if all_windows.count(window) > 1
    ]
    assert np.flatnonzero(index.is_repeated).tolist() == repeated


@given(st.lists(st.none() | st.text("abé\x00 \n\x0b", max_size=60)))
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    expected_words = [(t or "").encode().split() for t in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), words.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
