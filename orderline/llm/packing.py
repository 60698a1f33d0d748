"""Pack tokenized documents into fixed-length training sequences with little padding."""

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from orderline.llm import arrays
from orderline.llm.columns import create_literal_df, text_or_empty
from orderline.llm.cutting_stock import Pattern, plan_bins
from orderline.llm.symbols import Bytes
from orderline.llm.word_cache import WordCache
from orderline.llm.workers import map_slices, ensure_parallelism
from orderline.operators.joins import broadcast_if_small
from orderline.operators.ordered import with_running_columns
from orderline.workspace import materialize

# Letters that normalise to letters. Some others gain a mark that merges with the following text.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = "!#$%&)*,.:;?"
_PROBE_TEXT = (
    "The quick  Fox, it's said,\nJUMPS over 1024 (lazy) dogs!! Étretat\tunpacked; ends."
)


class _Encoder:
    """Encodes text as little-endian 32-bit token ids using a ``tokenizers`` JSON definition.

    A tokenizer that drops whitespace, ignores case and splits on punctuation encodes each word
    independently, so results are cached per word. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.words = WordCache(self._encode_word)
        probe = pa.array([_PROBE_TEXT])
        self.encode = (
            self._by_word if self._by_word(probe) == self._whole(probe) else self._whole
        )

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return array("I", [token.id for token in self.tokenize(word)]).tobytes()
        return self._ids(word)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text) for text in texts.to_pylist()]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode via the cache, lowercasing plain words and splitting off trailing punctuation."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        stripped = pc.ascii_rtrim(dict_encoded.dictionary, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD)
        prefixes = pc.if_else(
            is_plain, pc.ascii_lower(stripped), dict_encoded.dictionary
        )
        word_bytes = Bytes(dict_encoded.dictionary)
        prefix_stops = word_bytes.offsets[:-1] + pc.binary_length(prefixes).to_numpy()
        suffixes = word_bytes.excerpts(prefix_stops, word_bytes.offsets[1:]).view(
            pa.string()
        )
        part_ids = self.words.of(pa.concat_arrays([prefixes, suffixes]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(prefixes)], part_ids[len(prefixes) :], b""
        )
        ids_by_text = arrays.to_list_array(
            ids.take(dict_encoded.indices), words.offsets
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it every ``max_tokens`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` and ``length`` in tokens, ``doc_tokens``,
    and ``ids`` as little-endian uint32 values. Null text is treated as empty and yields one chunk
    containing the EOS id. Rows are chunked independently, even with null or duplicate ids. Other
    columns are ignored. ``tokenizer_file`` only needs to exist where the application is launched.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(4, "little")
    chunk_bytes = 4 * max_tokens

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = [
            ids + eos_bytes
            for ids in _get_encoder(tokenizer_json).encode(batch["text"])
        ]
        doc_tokens = np.array([len(ids) // 4 for ids in encoded], np.int64)
        n_chunks = -(-doc_tokens // max_tokens)
        rows = arrays.segment_ids(n_chunks)
        starts = max_tokens * arrays.expand_ranges(np.zeros_like(n_chunks), n_chunks)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": (doc_tokens[rows] - starts).clip(max=max_tokens),
                "doc_tokens": doc_tokens[rows],
                "ids": [
                    ids[i : i + chunk_bytes]
                    for ids in encoded
                    for i in range(0, len(ids), chunk_bytes)
                ],
            }
        )

    text = make_valid_utf8(text_or_empty()).alias("text")
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        ensure_parallelism(docs.select(col("doc_id").cast("long"), text)),
        chunk_batch,
        schema,
    )


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table from rank ranges to sequence ids, with one row per pattern and size."""
    rows, n_assigned, n_sequences = [], Counter(), 0
    for pattern, n_bins in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                {
                    "size": size,
                    "first_rank": n_assigned[size] + 1,
                    "last_rank": n_assigned[size] + n_bins * per_sequence,
                    "per_sequence": per_sequence,
                    "first_sequence": n_sequences,
                }
            )
            n_assigned[size] += n_bins * per_sequence
        n_sequences += n_bins
    schema = "size long, first_rank long, last_rank long, per_sequence long, first_sequence long"
    return create_literal_df(spark, rows, schema)


def pack_pieces(
    chunks: DataFrame, max_tokens: int = 2048, n_sizes: int = 2048
) -> DataFrame:
    """Bin-pack chunks into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Chunks are counted by ``length``, rounded up only if there could be over ``n_sizes`` sizes. A
    cutting-stock solver uses that histogram to choose size patterns and their counts. Chunks are
    then ranked within each size, in blocks because sizes can be heavily skewed, and the rank
    determines the sequence. Offsets use the exact lengths, so they leave no gaps. The token ids
    are excluded from these steps and only joined back at the end.

    Ties are broken by a hash of ``doc_id`` and ``start``, which mixes the documents and makes the
    packing deterministic. Duplicate rows each get their own slot. All input columns are preserved,
    except that ``sequence_id`` and ``offset`` are replaced. Empty input returns an empty result.
    """
    bucket_width = -(-max_tokens // n_sizes)
    capacity = max_tokens // bucket_width
    indexed = materialize(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"),
            "length",
            least(ceil(col("length") / bucket_width), lit(capacity)).alias("size"),
            xxhash64("doc_id", "start").alias("lot"),
            struct("*").alias("piece"),
        )
    )
    length = col("length")
    valid_size = when(length.between(1, max_tokens), col("size"))
    histogram = dict(indexed.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    slots = _build_slot_table(chunks.sparkSession, plan_bins(histogram, capacity))

    metadata = indexed.drop("piece")
    ranked = with_running_columns(
        metadata, ["size"], ["lot", "number"], totals={"rank": lit(1)}
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments = materialize(
        ranked.join(broadcast(slots), "size")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "number",
            "sequence_id",
            (F.sum(length).over(window) - length).alias("offset"),
        )
    )
    packed = indexed.join(broadcast_if_small(assignments), "number")
    return packed.select("piece.*", "sequence_id", "offset")


def padding_length(n_tokens: Column, max_tokens: int) -> Column:
    """Return the padding needed to reach ``max_tokens``, or 0 if ``n_tokens`` is a power of two."""
    return when(bit_count(n_tokens) == 1, 0).otherwise(max_tokens - n_tokens)


def assemble_sequences(
    packed: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences, one row per ``sequence_id``.

    Each row has the padded ``ids``, ``n_tokens``, ``n_padding``, and the ``offsets`` and
    ``doc_ids`` of its chunks, which can be used to build an attention mask.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_padding = padding_length(col("n_tokens"), max_tokens)
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            concat(ids, padding).alias("ids"),
            "n_tokens",
            n_padding.alias("n_padding"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
