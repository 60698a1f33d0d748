"""Near-duplicate detection using SimHash and an anchor-point similarity join.

The join follows Afrati et al., "Fuzzy joins using MapReduce" (2012), with the codewords of a
covering code as anchors. Each fingerprint is bucketed by its nearest anchor, at most the covering
radius away, and probes every anchor within that radius plus the distance threshold. This
guarantees that it probes the bucket of each of its neighbours.

A single 64-bit code would need hundreds of thousands of probes. However, two fingerprints within
Hamming distance 4 differ by at most 2 bits in one half or at most 1 bit in the other. Each half is
therefore covered separately by the perfect 31-bit Hamming code (radius 1, 2²⁶ anchors),
which needs 171 probes on average.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderline.llm.clusters import find_connected_components
from orderline.llm.columns import create_literal_df, text_or_empty
from orderline.llm.workers import map_slices, ensure_parallelism
from orderline.operators.joins import broadcast_if_small, join_lookup
from orderline.session import estimate_task_count
from orderline.workspace import materialize, release_materialized

CODE_BITS, COVERING_RADIUS = 31, 1
MAX_DISTANCE = 7

_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINTS_PER_TASK = 200_000


def compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute a 64-bit SimHash by a per-bit majority vote over the text's shingle hashes."""
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. All shingles, including
    duplicates, are hashed with XXH64. Text with fewer than ``shingle_words`` words forms a single
    shingle. Null or blank text has fingerprint zero.
    """

    def hash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprints = [
            compute_simhash(text, shingle_words, seed)
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})

    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return map_slices(
        ensure_parallelism(texts_df), hash_batch, "doc_id long, fingerprint long"
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the 1-based position of the error bit, or 0 for a codeword."""
    syndrome = lit(0)
    for parity_bit in range(CODE_BITS.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(CODE_BITS) if (bit + 1) >> parity_bit & 1
        )
        syndrome += bit_count(word.bitwiseAND(parity_mask)) % 2 * (1 << parity_bit)
    return syndrome


def _split_fingerprints(distinct_df: DataFrame) -> DataFrame:
    """Emit one row per fingerprint ``half``, with a ``word`` holding its bits and half index."""
    bits = expr(f"shiftright(fingerprint, 32 * half) & {(1 << CODE_BITS) - 1}")
    return distinct_df.select(
        "fingerprint", explode(lit([0, 1])).alias("half")
    ).withColumns(
        {
            "word": bits + col("half").cast("long") * (1 << CODE_BITS),
            "syndrome": _syndrome(bits),
        }
    )


def _build_probe_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that map a word to the anchors it must probe, by half and syndrome."""
    probe_masks: dict[tuple[int, int], list[int]] = {}
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for n_flipped in range(COVERING_RADIUS + threshold + 1):
            for positions in combinations(range(1, CODE_BITS + 1), n_flipped):
                syndrome = int(np.bitwise_xor.reduce([0, *positions]))
                probe_masks.setdefault((half, syndrome), []).append(
                    sum(1 << p - 1 for p in positions)
                )
    rows = (
        {"half": h, "syndrome": s, "flips": masks}
        for (h, s), masks in probe_masks.items()
    )
    return create_literal_df(spark, rows, "half int, syndrome int, flips array<long>")


def _assign_anchor_tiles(halves_df: DataFrame, tile_size: int) -> DataFrame:
    """Bucket fingerprints by nearest ``anchor``, splitting skewed buckets into multiple tiles."""
    error_mask = expr("shiftright(shiftleft(1L, syndrome), 1)")
    assignments_df = halves_df.select(
        col("word").bitwiseXOR(error_mask).alias("anchor"), "fingerprint"
    )
    skewed_anchors_df = (
        assignments_df.groupBy("anchor").count().filter(col("count") > tile_size)
    )
    tile = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size))
    return (
        join_lookup(assignments_df, skewed_anchors_df, ["anchor"])
        .groupBy("anchor", tile.alias("tile"))
        .agg(collect_list("fingerprint").alias("residents"))
        .drop("tile")
    )


def find_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_size: int = 128
) -> DataFrame:
    """Find each fingerprint's ``neighbours``: smaller fingerprints within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = distinct_df.sparkSession
    fingerprint = col("fingerprint")
    n_tasks = estimate_task_count(spark, distinct_df.count(), _FINGERPRINTS_PER_TASK)
    probes_df = (
        _split_fingerprints(distinct_df.repartition(n_tasks, "fingerprint"))
        .join(broadcast(_build_probe_masks(spark, max_distance)), ["half", "syndrome"])
        .select("fingerprint", "word", explode("flips").alias("flip"))
        .select(col("word").bitwiseXOR(col("flip")).alias("anchor"), "fingerprint")
    )

    def is_match(candidate: Column) -> Column:
        return (candidate < fingerprint) & (
            bit_count(candidate.bitwiseXOR(fingerprint)) <= max_distance
        )

    candidates_df = probes_df.join(
        _assign_anchor_tiles(_split_fingerprints(distinct_df), tile_size).hint(
            "shuffle_hash"
        ),
        "anchor",
    )
    return candidates_df.select(
        "fingerprint", F.filter("residents", is_match).alias("neighbours")
    )


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    tile_size: int = 128,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within ``max_distance`` bits.

    Returns for each row ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id)
    and ``kept`` (whether the row has that id). The join finds every matching pair. Fingerprints
    are deduplicated before matching, and skewed buckets are split into tiles of about
    ``tile_size`` fingerprints.

    Null and empty texts have fingerprint zero, and text is never truncated before hashing.
    Duplicate rows get the same result. A row with a null id can connect other rows but is never
    kept. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = materialize(compute_fingerprints(docs_df, shingle_words, seed))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = find_connected_components(
        find_similar_fingerprints(distinct_df, max_distance, tile_size)
    )
    clustered_df = distinct_df.join(
        broadcast_if_small(components_df), col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first_id", coalesce("component", "fingerprint").alias("root")
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup_df = materialize(
        join_lookup(clustered_df, component_ids_df, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    release_materialized(distinct_df)
    is_canonical = coalesce(col("doc_id") == col("component_id"), lit(False))
    return fingerprints_df.join(component_lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", is_canonical.alias("kept")
    )
