"""Tests for the prefix-table encoder and the decoder against the SentencePiece library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderline.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from orderline.llm.queries import PIECE_MODEL, get_tokenizer_path
from orderline.llm.word_cache import WordCache
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encode(library):
    encoder = PieceEncoder(library)
    return lambda texts: encoder.encode(pa.array(texts), False, False).to_pylist()


@pytest.fixture(scope="module")
def decoder(library):
    return PieceDecoder(library)


def test_codec_matches_sentencepiece_on_edge_cases(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(1), 30_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded = [library.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (doc_id, ids, library.decode(ids)) for (doc_id, _), ids in zip(rows, encoded)
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    model_path = get_tokenizer_path(PIECE_MODEL)
    assert_same_rows(
        encode_pieces(docs, model_path, round_trip=True).collect(), expected
    )
    decoded = decode_pieces(encode_pieces(docs, model_path, add_bos=True), model_path)
    assert_same_rows(decoded.collect(), [row[::2] for row in expected])


def test_handles_empty_input_and_null_token_ids(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    assert encode_pieces(documents(spark, []), model_path).collect() == []
    malformed_df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [264, None]), (3, [])]
    )
    assert sorted(decode_pieces(malformed_df, model_path).collect()) == [
        (1, None),
        (2, None),
        (3, ""),
    ]


def test_encode_matches_sentencepiece_on_space_runs_with_tied_scores(encode, library):
    texts = [
        f"{a}{' ' * n}{b}"
        for n in range(70)
        for a in ("", "a")
        for b in ("", "the", "\n")
    ]
    assert encode(texts) == library.encode(texts)


def test_encode_matches_sentencepiece_on_every_piece_with_random_suffix(
    encode, library
):
    rng = Random(2)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    texts = [
        piece + "".join(rng.choices(pieces, k=2)).replace("▁", "") for piece in pieces
    ]
    assert encode(texts) == library.encode(texts)


@given(text=st.text() | st.text("abethrs =-.\n"))
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece_on_arbitrary_text(encode, library, text):
    assert encode([text]) == [library.encode(text)]


@given(ids=st.lists(st.integers(0, 270) | st.integers(0, 31_999), max_size=8))
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece_on_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_cache_encodes_each_word_once_until_eviction():
    misses = []
    cache = WordCache(lambda word: misses.append(word) or word.encode(), max_bytes=45)
    for words in ("aba", "", "cab", "def", "ea"):
        assert (
            b"".join(cache.of(pa.array(words, pa.string())).to_pylist())
            == words.encode()
        )
    assert "".join(misses) == "abcdefa"
