"""Tests for sequence packing: check tokens against the tokenizer and plans against known optima."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderline.llm import cutting_stock
from orderline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from orderline.llm.queries import WORD_TOKENIZER, get_tokenizer_path, with_checksums
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def expected_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            yield doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_every_token_belongs_to_exactly_one_piece(spark, name):
    rng = Random(1)
    alphabet = [
        "a",
        "Z",
        "s",
        "'",
        ".",
        "!",
        "#",
        "é",
        "́",
        "7",
        " ",
        " ",
        "\n",
        "<|endoftext|>",
    ]
    noise = ["".join(rng.choices(alphabet, k=60)) for _ in range(100)] + [
        "GELDİ. \u0958!"
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *noise, generate_text(rng, 20_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces = tokenize_and_chunk(
        add_conflicting_columns(documents(spark, rows)), get_tokenizer_path(name)
    )
    packed = pack_pieces(with_checksums(pieces)).collect()
    assert_same_rows([row[:5] for row in packed], expected_pieces(rows, name, 2048))
    assert max(sequence_lengths(packed)) <= 2048


def test_packs_skewed_lengths_tightly_and_deterministically(spark):
    rng = Random(2)
    lengths = [700] * 1000 + [rng.randint(1, 2048) for _ in range(2000)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = create_df(spark, "doc_id long, start long, length long", rows)
    packed = pack_pieces(pieces).collect()
    packed_lengths = sequence_lengths(packed)
    assert sum(packed_lengths) == sum(lengths) and max(packed_lengths) <= 2048
    assert len(packed_lengths) <= len(
        cutting_stock._best_fit_decreasing(np.array(lengths), 2048)
    )
    assert_same_rows(pack_pieces(pieces.repartition(7)).collect(), packed)


def test_concatenates_pieces_and_pads_unless_length_is_power_of_two(spark):
    rows = [
        (1, 0, 0, 3, b"aaaa" * 3),
        (2, 0, 3, 2, b"bbbb" * 2),
        (3, 1, 0, 4, b"cccc" * 4),
    ]
    schema = "doc_id long, sequence_id long, offset long, length long, ids binary"
    assert sorted(
        assemble_sequences(create_df(spark, schema, rows), 8, pad_id=9).collect()
    ) == [
        (0, b"a" * 12 + b"b" * 8 + b"\x09\0\0\0" * 3, 5, 3, [0, 3], [1, 2]),
        (1, b"c" * 16, 4, 0, [0], [3]),
    ]


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(spark, "doc_id long, start long, length long", [(1, 0, 2049)])
        )


def test_column_generation_reaches_optimum_missed_by_greedy_basis():
    full_bins = [(43, 44, 13), (45, 28, 27), (29, 34, 37)]
    sizes = np.sort(np.ravel(full_bins))
    demand = np.full(9, 100)
    for fill_to_capacity in (True, False):
        assert (
            cutting_stock._greedy_basis(sizes, demand, 100, fill_to_capacity)[1].sum()
            > 310
        )
    patterns, pattern_counts = cutting_stock.solve_relaxation(sizes, demand, 100, gap=0)
    assert pattern_counts.sum() == pytest.approx(
        300
    ) and pattern_counts @ patterns == pytest.approx(demand)
    assert cutting_stock.plan_bins(dict(zip(sizes, demand)), 100).total() == 300


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50) | st.integers(1, 10**11)))
@settings(deadline=None)
def test_plan_assigns_every_item_exactly_once(histogram):
    assigned = Counter()
    for pattern, n_bins in cutting_stock.plan_bins(histogram, 40).items():
        assert sum(pattern) <= 40
        assigned.update(
            {size: n_bins * count for size, count in Counter(pattern).items()}
        )
    assert assigned == histogram
