"""Classify document quality by perplexity under a language model trained on trusted text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    lit,
    percentile,
    when,
    zeroifnull,
)

from orderline.llm.kneser_ney import compute_perplexities, train_language_model
from orderline.llm.workers import ensure_parallelism
from orderline.operators.joins import broadcast_if_small, join_lookup
from orderline.workspace import materialize, release_materialized


def threshold_by_language(
    scored_df: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compare each row's ``log_perplexity`` with quantile thresholds computed per ``lang``.

    Adds ``perplexity``, ``max_perplexity`` (``tolerance`` times the language's ``quantile``),
    ``kept`` and ``bucket`` (the row's tertile within its language). Quantiles use log perplexities
    rounded up to 0.01, which limits the aggregation state to a few thousand counters.
    """
    log_perplexity = col("log_perplexity")
    quantiles = col("levels")
    quantiles_agg = percentile(
        ceil(100 * log_perplexity) / 100, [1 / 3, 2 / 3, quantile]
    )
    quantiles_df = materialize(
        scored_df.groupBy("lang").agg(quantiles_agg.alias("levels"))
    )
    log_threshold = quantiles[2] + math.log(tolerance)
    bucket = when(log_perplexity <= quantiles[0], "head").when(
        log_perplexity <= quantiles[1], "middle"
    )
    return (
        join_lookup(scored_df, broadcast_if_small(quantiles_df), ["lang"])
        .withColumns(
            {
                "perplexity": exp(log_perplexity),
                "max_perplexity": exp(log_threshold),
                "bucket": bucket.when(log_perplexity.isNotNull(), "tail"),
                "kept": coalesce(log_perplexity <= log_threshold, lit(False)),
            }
        )
        .drop("levels")
    )


def classify_by_perplexity(
    docs_df: DataFrame,
    trusted_ids_df: DataFrame,
    *,
    quantile: float = 0.5,
    tolerance: float = 20.0,
    vocabulary_size: int = 1 << 16,
    n_waves: int = 4,
) -> DataFrame:
    """Train a Kneser-Ney model on trusted documents and classify each full text by perplexity.

    ``trusted_ids_df`` lists the ``doc_id`` of known high-quality documents, all of which are used
    for training. A document is kept if its perplexity is at most ``tolerance`` times the
    ``quantile`` for its language. The defaults reject only outliers far above the language's
    median, so a clean corpus loses very few rows. A tolerance of 1 keeps a fixed fraction instead.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``max_perplexity``, ``bucket``
    (``head``, ``middle`` or ``tail``) and ``kept`` for each row.

    Text that is null or has no words gets a null perplexity and is rejected. Null languages form
    their own group. The threshold is inclusive. Rows with the same id, including null, share one
    score. Without trusted text all words are equally likely, so every document with words is kept.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    trusted_df = materialize(
        trusted_ids_df.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    texts_df = ensure_parallelism(docs_df.select("doc_id", "text"))
    flagged_df = texts_df.join(broadcast_if_small(trusted_df), "doc_id", "left")
    model = train_language_model(flagged_df.filter("is_trusted"), vocabulary_size)
    perplexities_df = compute_perplexities(flagged_df, model, "is_trusted", n_waves)
    scored_df = materialize(
        join_lookup(docs_df.select("doc_id", "lang"), perplexities_df, ["doc_id"])
    )
    release_materialized(trusted_df, model.counts)
    return threshold_by_language(scored_df, quantile, tolerance).select(
        *["doc_id", "lang", zeroifnull("n_words").alias("n_words")],
        *["perplexity", "max_perplexity", "bucket", "kept"],
    )
