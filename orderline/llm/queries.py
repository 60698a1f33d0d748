"""Queries that run each corpus operator on a data directory with its standard settings.

The directory contains ``documents``, ``embeddings`` and ``labels`` as ``NAME.parquet``. For
operators that return text or token ids, the query reports their sizes and digests instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from orderline.llm.columns import words
from orderline.llm.embedding_dedup import group_similar_vectors
from orderline.llm.license_scan import scan_licenses, train_license_model
from orderline.llm.packing import tokenize_and_chunk, pack_pieces
from orderline.llm.piece_codec import encode_pieces
from orderline.llm.quality_classifier import classify_by_perplexity
from orderline.llm.quality_rules import apply_quality_rules
from orderline.llm.simhash import group_near_duplicates
from orderline.llm.substring_dedup import remove_repeated_passages
from orderline.llm.suffix_array_dedup import remove_repeated_bytes
from orderline.llm.toxicity import score_toxicity, train_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Replace each chunk's token ids with their CRC-32 checksum."""
    return chunks_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a digest."""
    deduped_df = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference and ``kept`` flag."""
    return apply_quality_rules(read_corpus(spark, data_dir))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks_df = tokenize_and_chunk(
        read_corpus(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(with_checksums(chunks_df))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs_df = read_corpus(spark, data_dir)
    return scan_licenses(docs_df, train_license_model(docs_df))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs_df = read_corpus(spark, data_dir)
    return encode_pieces(
        docs_df, get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters_df = group_near_duplicates(read_corpus(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its near-duplicate count within its label."""
    return group_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte spans and return byte counts, span counts and a digest."""
    return remove_repeated_bytes(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        *["doc_id", "n_bytes", "n_removed"],
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag using a model trained on trusted text."""
    return classify_by_perplexity(
        read_corpus(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (non-toxic) to 2, and ``kept`` flag."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_toxicity(
        docs_df, read_corpus(spark, data_dir, "labels"), split_top_grade=True
    )
    return score_toxicity(docs_df, model).drop("text")
