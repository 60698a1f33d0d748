"""Encode and decode text with a SentencePiece BPE model.

The encoder does not apply merges directly. A token sequence is the BPE encoding of a text if and
only if every adjacent pair is *compatible*, meaning the two tokens stay separate when encoded
together (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of a word
therefore has exactly one possible last token: the Aho-Corasick match ending at that position that
is compatible with the preceding token. Token ids are recovered by backtracking through this table.

The ``sentencepiece`` library is only used to load the model and normalise the text.
"""

import math
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from orderline.llm import arrays
from orderline.llm.columns import text_or_empty
from orderline.llm.symbols import Bytes
from orderline.llm.word_cache import WordCache, to_id_lists
from orderline.llm.workers import map_slices, ship_package, ensure_parallelism

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 250_000

# Sentinel bytes that never occur in valid UTF-8. _CONTROL marks a control token, which ends a run
# of byte pieces without emitting text. A real 0xFF byte piece is mapped to _INVALID instead.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    """Encodes text to the same token ids as the model's BPE merges."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        self.ids = {
            model.id_to_piece(i): array("i", [i]).tobytes() for i in regular_ids
        }
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("The model must fall back on bytes for unknown characters")

        self.history = cache(self._history)
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if len(piece) > 1 and self.history(piece)[-1][0] == piece:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._is_compatible)
        self.words = WordCache(self._encode_word)

        # It is safe to split between two bytes that are never adjacent within a piece or character.
        # The resulting segments, mostly words, are encoded and cached independently.
        self.can_cut = np.ones((256, 256), bool)
        self.can_cut[:, 0x80:0xC0] = False
        for piece in self.scores:
            for left, right in pairwise(piece.replace(SPACE_MARK, " ").encode()):
                self.can_cut[left, right] = False

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return a token's merge history as (first part, last part, next merge score) tuples."""
        parts, states = list(token), []
        while True:
            scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-math.inf)
            states.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _is_compatible(self, *pair: str) -> bool:
        """Check that no merge crosses the boundary between two tokens. Leftmost merges win ties."""
        left, right = map(self.history, pair)
        i = j = 0
        while True:
            (_, left_suffix, left_score), (right_prefix, _, right_score) = (
                left[i],
                right[j],
            )
            boundary_score = self.scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> list[str]:
        """Build a table where entry ``i`` is the last token of the prefix ending at ``word[i]``.

        Entries default to the character itself when no longer compatible piece matches.
        """
        table = list(word)
        is_compatible = self.compatible
        resolved_end = -1
        for end, piece in self.automaton.iter(word):
            if end != resolved_end:
                prev_end = end - len(piece)
                if prev_end < 0 or is_compatible(table[prev_end], piece):
                    table[end], resolved_end = piece, end
        return table

    def _encode_word(self, word: str) -> bytes:
        table = self.last_tokens(word.replace(" ", SPACE_MARK))
        end = len(word) - 1
        reversed_ids = []
        while end >= 0:
            token = table[end]
            reversed_ids.append(self.ids.get(token) or self._spell(token))
            end -= len(token)
        return b"".join(reversed_ids[::-1])

    def _spell(self, character: str) -> bytes:
        return array(
            "i", [self.byte_ids[value] for value in character.encode()]
        ).tobytes()

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        bos_bytes = array("i", [self.model.bos_id()] * add_bos).tobytes()
        eos_bytes = array("i", [self.model.eos_id()] * add_eos).tobytes()
        normalized = [
            self.model.normalize(t).replace(SPACE_MARK, " ") for t in texts.to_pylist()
        ]
        text = Bytes(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(text.data) + 1, bool)
        is_boundary[1:-1] = self.can_cut.take(
            text.data[:-1].astype(np.uint16) << 8 | text.data[1:]
        )
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_words = self.words.of(text.parts(boundaries).view(pa.string()))
        encoded_texts = pc.binary_join(
            arrays.to_list_array(
                encoded_words, np.searchsorted(boundaries, text.offsets)
            ),
            b"",
        )
        return to_id_lists(
            [bos_bytes + ids + eos_bytes for ids in encoded_texts.to_pylist()]
        )


class PieceDecoder:
    """Decodes token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)
        self.surfaces = pa.array(map(self._surface, range(len(model))), pa.binary())

    def _surface(self, piece_id: int) -> bytes:
        piece = self.model.id_to_piece(piece_id)
        if self.model.is_control(piece_id):
            return _CONTROL
        if self.model.is_unknown(piece_id):
            return " ⁇ ".encode()
        if self.model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5]).replace(_CONTROL, _INVALID)
        return piece.replace(SPACE_MARK, " ").encode()

    def _text(self, ids: pa.Array, raw_bytes: bytes) -> str:
        text = _ESCAPED_BYTE_PATTERN.sub(
            lambda match: "" if match[0] == "\udcff" else "�",
            raw_bytes.strip(_CONTROL).decode(errors="surrogateescape"),
        )
        non_control_ids = (i for i in map(int, ids) if not self.model.is_control(i))
        first_piece = self.model.id_to_piece(next(non_control_ids, self.model.unk_id()))
        return (
            text[1:] if self.adds_space and first_piece.startswith(SPACE_MARK) else text
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, returning null if the list is null or contains a null."""
        pieces = self.surfaces.take(ids.values)
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, pieces), b""
        ).to_pylist()
        texts = (
            (
                self._text(token_ids.values, raw_bytes)
                if token_ids.is_valid and raw_bytes is not None
                else None
            )
            for token_ids, raw_bytes in zip(ids, raw_texts)
        )
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_encoder(model_proto: bytes) -> PieceEncoder:
    return PieceEncoder(SentencePieceProcessor(model_proto=model_proto))


@lru_cache(maxsize=1)
def _get_decoder(model_proto: bytes) -> PieceDecoder:
    return PieceDecoder(SentencePieceProcessor(model_proto=model_proto))


def encode_pieces(
    docs_df: DataFrame,
    model_file: str,
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` identical to SentencePiece's.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.
    ``model_file`` only needs to exist on the driver. Null text is treated as empty and yields only
    the requested BOS/EOS tokens. Rows are encoded independently and without truncation, including
    those with a null or duplicate ``doc_id``. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    model_proto = Path(model_file).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = _get_encoder(model_proto).encode(batch["text"], add_bos, add_eos)
        decoded = (
            {"decoded": _get_decoder(model_proto).decode(ids)} if round_trip else {}
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    text = make_valid_utf8(text_or_empty()).alias("text")
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_slices(
        ensure_parallelism(docs_df.select(col("doc_id").cast("long"), text)),
        encode_batch,
        schema,
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` as SentencePiece does, returning ``doc_id`` and ``decoded``.

    The text is null if the list is null or contains a null. Out-of-range ids raise an error.
    """
    model_proto = Path(model_file).read_bytes()
    ship_package(encoded_df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_decoder(model_proto).decode(ids)

    return encoded_df.select("doc_id", decode("ids").alias("decoded"))
