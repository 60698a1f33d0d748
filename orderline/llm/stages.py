"""Pipeline stages that turn raw documents into packed training data.

Each stage takes a SparkSession, the output of the previous stage, and the corpus data directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
returns an empty DataFrame for empty input.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, struct, when

from orderline.llm import queries
from orderline.llm.columns import quoted
from orderline.llm.packing import tokenize_and_chunk, pack_pieces
from orderline.llm.quality_classifier import classify_by_perplexity
from orderline.llm.simhash import group_near_duplicates
from orderline.llm.substring_dedup import remove_repeated_passages
from orderline.llm.toxicity import score_toxicity, train_toxicity
from orderline.operators.joins import broadcast_if_small
from orderline.sources import storage
from orderline.workspace import (
    materialize,
    release_materialized,
    scratch_scope,
    write_intermediate,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on materialized ids, broadcast when small to avoid shuffling the text."""
    wrapped = docs.select(struct("*").alias("document"))
    join_condition = col("document.doc_id").eqNullSafe(col("doc_id"))
    return wrapped.join(broadcast_if_small(ids), join_condition, how).select(
        "document.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model fit on the corpus labels.

    Each row is scored independently on its full text. Rows with null or empty text are kept.
    """
    labels = queries.read_corpus(spark, data_dir, "labels")
    model = train_toxicity(
        queries.read_corpus(spark, data_dir), labels, split_top_grade=True
    )
    wrapped = docs.select("text", struct("*").alias("document"))
    return score_toxicity(wrapped, model).filter("kept").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or whose perplexity is too high for their language.

    The model is trained on the input documents labelled as high quality. Rows that share an id,
    including a null id, are kept or dropped together.
    """
    predictions = classify_by_perplexity(
        docs, queries.read_trusted_ids(spark, data_dir)
    )
    rejected_ids = materialize(
        predictions.filter("not kept").select("doc_id").distinct()
    )
    return _filter_by_ids(docs, rejected_ids, "left_anti")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form one group. Rows with a null id are dropped. An id shared by several
    rows is kept if any of them is its group's representative; its rows are deduplicated by text.
    """
    groups = group_near_duplicates(docs, shingle_words=4, max_distance=4)
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_ids = materialize(id_stats.filter("not kept or n_rows > 1"))
    unique_docs = _filter_by_ids(docs, affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_ids(docs, duplicate_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    passthrough = struct(*map(quoted, docs.drop("text").columns)).alias("document")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    document = col("document")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            document["n_chars"]
        )
        deduped = deduped.withColumn("document", document.withField("n_chars", n_chars))
    return deduped.select("document.*", "text").select(*map(quoted, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2048-token sequences.

    Returns one row per chunk with its token ``ids`` and their checksum, ready for
    :func:`orderline.llm.packing.assemble_sequences`. Null text is treated as empty and yields only
    the end-of-text token.
    """
    chunks = tokenize_and_chunk(
        docs, queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


@contextmanager
def _job_description(spark: SparkSession, name: str) -> Iterator[None]:
    spark.sparkContext.setJobDescription(name)
    try:
        yield
    finally:
        spark.sparkContext.setJobDescription(None)


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = queries.read_corpus(spark, data_dir)
    for name, stage in stages:
        with _job_description(spark, name):
            previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        release_materialized(previous_docs)
    return docs


def resume_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Like :func:`run_stages`, but checkpoint to ``work_dir`` and skip completed stages.

    Each attempt writes to its own directory, then records that directory and its input in the
    stage's ``finished`` marker file, so partial output is never read and nothing is overwritten.
    Raises ``ValueError`` if ``work_dir`` was created from a different ``data_dir``. In-place
    changes to the input tables are not detected.
    """
    docs = queries.read_corpus(spark, data_dir)
    source = data_dir.rstrip("/")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"{work_dir}/{stage_number}-{name}"
        if not storage.file_size(spark, f"{stage_dir}/finished"):
            attempt = f"attempt-{uuid.uuid4().hex}"
            with _job_description(spark, name), scratch_scope():
                write_intermediate(
                    stage(spark, docs, data_dir), f"{stage_dir}/{attempt}"
                )
            storage.write_text(
                spark, f"{stage_dir}/finished", json.dumps([source, attempt])
            )
        recorded_source, attempt = json.loads(
            storage.read_text(spark, f"{stage_dir}/finished")
        )
        if recorded_source != source:
            raise ValueError(
                f"{stage_dir} was made from {recorded_source}, not from {source}"
            )
        docs = spark.read.parquet(f"{stage_dir}/{attempt}")
        source = attempt
    return docs
