"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Counts are materialised in a table that grows with the training corpus; only the size-limited
vocabulary is sent to every task. Counts are sharded by context, so a word's probability can be
computed from a single shard. Scoring joins the corpus's trigrams to their shards and aggregates by
document. Counts and trigrams are shuffled as compressed columns, at about four bytes each.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    pmod,
    xxhash64,
)

from orderline.llm import arrays
from orderline.llm.vocabulary import (
    FIRST_WORD_ID,
    Vocabulary,
    build_vocabulary,
    build_trigrams,
)
from orderline.llm.workers import map_slices
from orderline.operators.joins import broadcast_if_small
from orderline.session import estimate_task_count
from orderline.workspace import materialize

MAX_VOCABULARY = 1 << 21

# Out-of-vocabulary penalty: a word shape's probability is split among this many spellings.
UNKNOWN_SPELLINGS = 1 << 16

# Sum log probabilities as fixed-point integers so results do not depend on task order.
_LOG_PROB_SCALE = 1 << 27

_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
_TASKS_PER_BUCKET = 16
_WORDS_PER_CHUNK = 200_000
_SENTINEL_ID = np.iinfo(np.int64).min

# Each row holds either a shard's packed ``grams`` or a ``tally``. The tally contains per-token
# continuation counts for order 1, and counts of counts for the higher orders.
_TALLY_TYPE = pa.map_(pa.int64(), pa.int64())
_COUNTS_SCHEMA = pa.schema(
    dict(order=pa.int32(), shard=pa.int32(), grams=pa.binary(), tally=_TALLY_TYPE)
)


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns each token a range of shards proportional to its training frequency.

    Frequent tokens span many shards; a hash of the neighbouring token in the n-gram selects one.
    """

    vocabulary: Vocabulary
    n_shards: int

    def spans(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards for each token."""
        offsets = arrays.sizes_to_offsets(self.vocabulary.counts + 1)
        shard_size = -(-offsets[-1] // self.n_shards)
        first = offsets[:-1] // shard_size
        last = (offsets[1:] - 1) // shard_size
        return first[tokens], (last - first + 1)[tokens]

    def shards(self, tokens: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        first, n_token_shards = self.spans(tokens)
        return first + _hash_to_range(neighbours, n_token_shards)


@dataclass(frozen=True)
class LanguageModel:
    """Sharded trigram and bigram continuation ``counts``, plus small in-memory model parameters.

    ``continuations`` holds the number of distinct tokens that precede each token.
    ``discounts[order][k]`` is subtracted from a count of k, with k capped at 3.
    """

    layout: _ShardLayout
    counts: DataFrame
    continuations: np.ndarray
    discounts: dict[int, np.ndarray]


def _hash_to_range(keys: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
    return (arrays.hash64(keys) >> np.uint64(33)).view(np.int64) * n_buckets >> 31


def _pack_counts(keys: np.ndarray, *counts: np.ndarray) -> bytes:
    return arrays.compress_columns(np.diff(keys, prepend=0), *counts)


def _sum_by_key(parts: list[np.ndarray]) -> np.ndarray:
    """Merge arrays keyed by their first row, summing the other rows per key and sorting by key."""
    keys, *counts = np.hstack(parts)
    order = np.argsort(keys)
    run_offsets = arrays.run_offsets(keys[order])
    sums = [arrays.segment_sums(row[order], run_offsets) for row in counts]
    return np.stack([keys[order[run_offsets[:-1]]], *sums])


def _sum_packed_counts(
    packed: Iterable[bytes], n_counts: int = 1
) -> tuple[np.ndarray, ...]:
    """Sum packed counts by key incrementally, so memory scales with the number of distinct keys."""
    buffer = [np.empty((1 + n_counts, 0), np.int64)]
    n_pending = 0
    for part in map(arrays.unpack, packed):
        np.cumsum(part[0], out=part[0])
        buffer.append(part)
        n_pending += part.shape[1]
        if n_pending > 1 << 20:
            buffer, n_pending = [_sum_by_key(buffer)], 0
    return tuple(_sum_by_key(buffer))


def _count_of_counts(counts: np.ndarray) -> dict[int, int]:
    """Return the number of counts equal to each of 1, 2, 3 and 4."""
    return {count: np.count_nonzero(counts == count) for count in (1, 2, 3, 4)}


def estimate_discounts(count_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate the discounts ``[0, D1, D2, D3+]``, using defaults if there is too little data."""
    n = np.array([*count_of_counts], float)
    k = np.arange(1, 4)
    if not n.all():
        return _FALLBACK_DISCOUNTS
    discounts = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _compute_partial_counts(
    batch: pa.RecordBatch, layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Count a batch's trigrams and partition them by their last two tokens."""
    size = len(layout.vocabulary)
    _, (first, middle, last) = build_trigrams(batch["text"], layout.vocabulary)
    keys, counts = np.unique((middle * size + first) * size + last, return_counts=True)
    partitions = dict(arrays.group_indices(layout.shards(keys % size, keys // size**2)))
    packed = [
        _pack_counts(keys[indices], counts[indices]) for indices in partitions.values()
    ]
    yield pa.record_batch(
        {
            "part": pa.array(partitions, pa.int32()),
            "grams": pa.array(packed, pa.binary()),
        }
    )


def _compute_final_counts(
    batches: Iterator[pa.RecordBatch], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's trigram counts, derive continuation counts, and shard both by context."""
    size = len(layout.vocabulary)
    keys, counts = _sum_packed_counts(
        packed for batch in batches for packed in batch["grams"].to_pylist()
    )
    middle, first = np.divmod(keys // size, size)
    bigrams, bigram_continuations = np.unique(
        middle * size + keys % size, return_counts=True
    )
    unigrams, unigram_continuations = np.unique(bigrams % size, return_counts=True)

    rows = [
        (3, None, None, _count_of_counts(counts)),
        (2, None, None, _count_of_counts(bigram_continuations)),
        (1, None, None, dict(zip(unigrams.tolist(), unigram_continuations.tolist()))),
    ]
    for shard, indices in arrays.group_indices(layout.shards(middle, first)):
        rows.append((3, shard, _pack_counts(keys[indices], counts[indices]), None))
    first_shards, n_shards = layout.spans(bigrams // size)
    source_rows = arrays.segment_ids(n_shards)
    for shard, indices in arrays.group_indices(
        arrays.expand_ranges(first_shards, n_shards)
    ):
        rows.append(
            (
                2,
                shard,
                _pack_counts(
                    bigrams[source_rows[indices]],
                    bigram_continuations[source_rows[indices]],
                ),
                None,
            )
        )
    yield pa.record_batch(list(zip(*rows)), schema=_COUNTS_SCHEMA)


def _merge_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge count fragments from all partitions into one row per shard and n-gram order."""
    rows, fragments = [], defaultdict(list)
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["shard"] is None:
            rows.append(row)
        else:
            fragments[row["order"], row["shard"]].append(row["grams"])
    for (order, shard), packed in fragments.items():
        rows.append(
            {
                "order": order,
                "shard": shard,
                "grams": _pack_counts(*_sum_packed_counts(packed)),
            }
        )
    yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


def train_language_model(
    training_df: DataFrame, vocabulary_size: int = 1 << 16, shard_words: int = 1 << 20
) -> LanguageModel:
    """Train a trigram model on the ``text`` column, without sampling or pruning.

    Text is split on ASCII whitespace, preserving case and punctuation. Out-of-vocabulary words
    are counted by word shape. One shard is created per ``shard_words`` words.
    """
    if not FIRST_WORD_ID < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(
            f"vocabulary_size must be over {FIRST_WORD_ID} and at most {MAX_VOCABULARY}"
        )
    vocabulary = build_vocabulary(training_df, vocabulary_size)
    n_shards = estimate_task_count(
        training_df.sparkSession, int(vocabulary.counts.sum()), shard_words
    )
    layout = _ShardLayout(vocabulary, n_shards)
    partial_counts_df = map_slices(
        training_df.select("text"),
        lambda batch: _compute_partial_counts(batch, layout),
        "part int, grams binary",
    )
    fragments_df = partial_counts_df.repartitionById(n_shards, "part").mapInArrow(
        lambda batches: _compute_final_counts(batches, layout),
        "order int, shard int, grams binary, tally map<long, long>",
    )
    tally_hash = F.hash(map_entries("tally"))
    sharded_df = fragments_df.repartitionById(n_shards, coalesce("shard", tally_hash))
    counts_df = materialize(
        sharded_df.mapInArrow(_merge_shard_counts, fragments_df.schema)
    )
    totals_by_order = {
        order: np.zeros(len(vocabulary), np.int64) for order in (1, 2, 3)
    }
    totals_df = (
        counts_df.select("order", explode("tally")).groupBy("order", "key").sum("value")
    )
    for order, key, total in totals_df.collect():
        totals_by_order[order][key] = total
    continuations = totals_by_order.pop(1)
    discounts = {
        order: estimate_discounts(totals[1:5])
        for order, totals in totals_by_order.items()
    }
    discounts[1] = estimate_discounts(_count_of_counts(continuations).values())
    return LanguageModel(layout, counts_df, continuations, discounts)


class _NgramCounts:
    """A shard's counts for one n-gram order, keyed by ``context * size + token``."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, size: int, discounts: np.ndarray
    ):
        self.keys = keys
        self.size = size
        self.discounts = discounts
        run_offsets = arrays.run_offsets(keys // size)
        self.contexts = keys[run_offsets[:-1]] // size
        # Append a sentinel to each array so that a failed lookup (index -1) reads zero.
        self.counts = np.append(counts, 0)
        self.totals = np.append(arrays.segment_sums(counts, run_offsets), 0)
        capped_counts = counts.clip(max=3)
        discount_mass = [
            discounts[k] * arrays.segment_sums(capped_counts == k, run_offsets)
            for k in (1, 2, 3)
        ]
        self.freed = np.append(sum(discount_mass), 0)

    def look_up(
        self, keys: np.ndarray, leave_one_out: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's discounted probability, backoff weight and count.

        Where ``leave_one_out`` is true, one occurrence is first subtracted from the counts.
        """
        context = arrays.find(self.contexts, keys // self.size)
        stored_count = self.counts[arrays.find(self.keys, keys)]
        count = stored_count - (leave_one_out & (stored_count > 0))
        total = self.totals[context] - (stored_count - count)
        discount = self.discounts[count.clip(max=3)]
        discount_mass = (
            self.freed[context] - self.discounts[stored_count.clip(max=3)] + discount
        )
        divisor = total.clip(min=1)
        return (
            (count - discount) / divisor,
            np.where(total > 0, discount_mass / divisor, 1),
            count,
        )


def _iter_request_chunks(requests: pa.Table) -> Iterator[np.ndarray]:
    """Yield the requested trigrams in bounded chunks, each as a five-row array."""
    buffer = [np.empty((5, 0), np.int64)]
    n_buffered = 0
    for part in map(arrays.unpack, requests["grams"].to_pylist()):
        np.cumsum(part[0], out=part[0])
        buffer.append(part)
        n_buffered += part.shape[1]
        if n_buffered > _WORDS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, n_buffered = buffer[:1], 0
    yield np.hstack(buffer)


def _sum_surprisals(
    chunk: np.ndarray, counts_by_order: dict[int, _NgramCounts], size: int
) -> np.ndarray:
    """Return each document id in a chunk with its total negative log probability and word count."""
    ids, is_trained, first, middle, last = chunk
    keys = (middle * size + first) * size + last
    sort_indices = np.argsort(keys)
    ids, leave_one_out, keys, last = (
        column[sort_indices] for column in (ids, is_trained > 0, keys, last)
    )

    probability, weight = 0.0, 1.0
    for order, ngrams in ((3, keys), (2, keys // size**2 * size + last), (1, last)):
        discounted_prob, backoff_weight, count = counts_by_order[order].look_up(
            ngrams, leave_one_out
        )
        probability = probability + weight * discounted_prob
        weight = weight * backoff_weight
        leave_one_out &= count == 0
    log_probs = np.log(probability + weight / (size - 1))
    log_probs -= math.log(UNKNOWN_SPELLINGS) * (last < FIRST_WORD_ID)
    surprisal = np.rint(-log_probs * _LOG_PROB_SCALE).astype(np.int64)
    return _sum_by_key([np.stack([ids, surprisal, np.ones_like(ids)])])


def _score_shard(
    requests: pa.Table,
    counts: pa.Table,
    continuations: np.ndarray,
    discounts: dict[int, np.ndarray],
    n_buckets: int,
) -> pa.Table:
    """Score trigrams against one shard's counts and bucket the partial sums by document id."""
    size = len(continuations)
    count_rows = counts.to_pylist()
    counts_by_order = {
        1: _NgramCounts(np.arange(size), continuations, size, discounts[1])
    }
    for order in (2, 3):
        packed = (row["grams"] for row in count_rows if row["order"] == order)
        counts_by_order[order] = _NgramCounts(
            *_sum_packed_counts(packed), size, discounts[order]
        )
    sums = _sum_by_key(
        [
            _sum_surprisals(chunk, counts_by_order, size)
            for chunk in _iter_request_chunks(requests)
        ]
    )
    buckets = dict(arrays.group_indices(_hash_to_range(~sums[0], n_buckets)))
    packed = pa.array(
        [_pack_counts(*sums[:, indices]) for indices in buckets.values()], pa.binary()
    )
    return pa.table({"bucket": pa.array(buckets, pa.int32()), "sums": packed})


def _aggregate_document_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packed = (sums for batch in batches for sums in batch["sums"].to_pylist())
    ids, surprisal, n_words = _sum_packed_counts(packed, n_counts=2)
    columns = [
        pa.array(ids, mask=ids == _SENTINEL_ID),
        n_words,
        surprisal / n_words / _LOG_PROB_SCALE,
    ]
    yield pa.record_batch(columns, ["doc_id", "n_words", "log_perplexity"])


def _compute_replica_counts(
    docs_df: DataFrame, layout: _ShardLayout, task_words: int
) -> np.ndarray:
    """Compute how many replicas each shard needs from the number of words routed to it."""

    def count_words_per_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, (first, middle, _) = build_trigrams(batch["text"], layout.vocabulary)
        n_words = np.bincount(layout.shards(middle, first))
        yield pa.record_batch(
            {"shard": np.flatnonzero(n_words), "n_words": n_words[n_words > 0]}
        )

    shard_loads_df = map_slices(
        docs_df.select("text"), count_words_per_shard, "shard long, n_words long"
    )
    shards, n_words = (
        c.to_numpy() for c in shard_loads_df.groupBy("shard").sum("n_words").toArrow()
    )
    replicas = np.zeros(layout.n_shards, np.int64)
    replicas[shards] = -(
        -n_words // min(task_words, 1 + 2 * n_words.sum() // layout.n_shards)
    )
    return replicas


def _route_score_requests(
    batch: pa.RecordBatch, layout: _ShardLayout, replicas: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route a batch's trigrams to their shards, selecting a replica by document id hash."""
    rows, tokens = build_trigrams(batch["text"], layout.vocabulary)
    ids = batch["id"].to_numpy()[rows]
    is_trained = batch["is_trained"].to_numpy(zero_copy_only=False)[rows]
    shards = layout.shards(tokens[1], tokens[0])
    tasks = dict(
        arrays.group_indices(
            arrays.sizes_to_offsets(replicas)[shards]
            + _hash_to_range(ids, replicas[shards])
        )
    )
    packed = [
        arrays.compress_columns(
            np.diff(ids[indices], prepend=0),
            is_trained[indices],
            *tokens.take(indices, axis=1),
        )
        for indices in tasks.values()
    ]
    yield pa.record_batch(
        {"task": pa.array(tasks, pa.int32()), "grams": pa.array(packed, pa.binary())}
    )


def compute_perplexities(
    docs_df: DataFrame,
    model: LanguageModel,
    is_trained_col: str | None = None,
    n_waves: int = 4,
    task_words: int = 1 << 20,
) -> DataFrame:
    """Return ``n_words`` and ``log_perplexity`` (base e) for each ``doc_id`` with any words.

    ``is_trained_col`` names a boolean column that flags training documents. Their words are
    scored with leave-one-out counts, which makes them comparable with unseen documents.
    Rows that share an id are scored as one document, as are all rows with a null id.

    Shards that receive more than ``task_words`` words are replicated across tasks. Documents
    are joined in ``n_waves`` passes, so only one pass's shuffle data is on disk at a time.
    """
    spark, layout = docs_df.sparkSession, model.layout
    continuations = model.continuations
    discounts = model.discounts
    texts_df = docs_df.select(
        coalesce(col("doc_id").cast("long"), lit(_SENTINEL_ID)).alias("id"),
        coalesce(is_trained_col or lit(None), lit(False)).alias("is_trained"),
        "text",
    )
    replicas = _compute_replica_counts(texts_df, layout, n_waves * task_words)
    shards = arrays.segment_ids(replicas).astype(np.int32)
    tasks = pa.table({"shard": shards, "task": np.arange(len(shards), dtype=np.int32)})
    counts_df = model.counts.join(
        broadcast_if_small(spark.createDataFrame(tasks)), "shard"
    )
    n_buckets = max(
        spark.sparkContext.defaultParallelism, len(tasks) // _TASKS_PER_BUCKET
    )

    def group_by_task(df: DataFrame) -> GroupedData:
        return df.repartitionById(max(len(tasks), 1), "task").groupBy("task")

    def score_wave(wave: int) -> DataFrame:
        requests_df = map_slices(
            texts_df.filter(pmod(xxhash64("id"), lit(n_waves)) == wave),
            lambda batch: _route_score_requests(batch, layout, replicas),
            "task int, grams binary",
        )
        cogrouped = group_by_task(requests_df).cogroup(
            group_by_task(counts_df.select("task", "order", "grams"))
        )
        partial_scores_df = cogrouped.applyInArrow(
            lambda requests, counts: _score_shard(
                requests, counts, continuations, discounts, n_buckets
            ),
            "bucket int, sums binary",
        )
        schema = "doc_id long, n_words long, log_perplexity double"
        bucketed_df = partial_scores_df.repartitionById(n_buckets, "bucket")
        return materialize(bucketed_df.mapInArrow(_aggregate_document_scores, schema))

    return reduce(DataFrame.union, map(score_wave, range(n_waves)))
