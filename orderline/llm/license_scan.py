"""Paragraph-level detection of licence notices in documents.

The classifier is trained on a bounded sample. The scan uses only the DataFrame API: the model is
embedded in the plan as literals, paragraphs are scored map-side, and only predictions are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    exp,
    explode,
    get,
    inline_outer,
    lit,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderline.llm.columns import (
    nested_literal,
    create_literal_df,
    is_in,
    let,
    extract_terms,
    text_or_empty,
)
from orderline.llm.fitting import sample_by_id
from orderline.llm.license_model import LicenseModel, fit_license_model
from orderline.llm.license_templates import HARD_NEGATIVES, UNKNOWN, templates
from orderline.llm.workers import ensure_parallelism

# Matches a blank line or a newline that ends a sentence. Lines wrapped mid-sentence are not split.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*|\s*\n)"

# Sampled text that matches may be a real notice, so it is excluded from the negative examples.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permi|proprietary|public domain|under|spdx"
)


def _tokenize(paragraph: Column) -> Column:
    return extract_terms(replace(paragraph, lit("icence"), lit("icense")))


def _extract_ngrams(words: Column) -> Column:
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_distinct(concat(words, bigrams))


def train_license_model(
    docs: DataFrame,
    examples: DataFrame | None = None,
    *,
    max_prose: int = 1000,
    max_prose_words: int = 400,
    max_examples: int = 5000,
) -> LicenseModel:
    """Train the classifier on the built-in notices, using corpus paragraphs as negative examples.

    The unknown class uses one paragraph from each of at most ``max_prose`` documents, truncated to
    ``max_prose_words`` words. These limits apply only to training: the scan reads all text.
    ``examples`` adds up to ``max_examples`` labelled notices (``family`` and ``text``), which also
    serve as templates; the family ``unknown`` marks a hard negative. Rows with nulls are skipped.
    """
    built_in = [*templates(), *((UNKNOWN, text) for text in HARD_NEGATIVES)]
    rows = ({"family": family, "text": text} for family, text in built_in)
    notices = create_literal_df(docs.sparkSession, rows, "family string, text string")
    if examples is not None:
        custom = examples.select("family", "text").dropna()
        notices = notices.union(
            custom.orderBy(xxhash64("text"), "family").limit(max_examples)
        )
    tokenized = notices.select("family", _tokenize(col("text")).alias("words")).filter(
        "size(words) > 0"
    )

    sampled_ids = broadcast(sample_by_id(docs.select("doc_id"), max_prose))
    paragraph = let(
        split(text_or_empty(), PARAGRAPH_BREAK),
        lambda paragraphs: paragraphs[
            pmod(xxhash64("text"), size(paragraphs)).cast("int")
        ],
    )
    negatives = (
        docs.join(sampled_ids, "doc_id", "left_semi")
        .select(explode(array(paragraph)).alias("paragraph"))
        .filter(~col("paragraph").rlike(_LEGAL_KEYWORD_PATTERN))
        .select(F.slice(_tokenize(col("paragraph")), 1, max_prose_words).alias("words"))
        .orderBy("words")
        .limit(max_prose)
    )
    labelled = sorted(map(tuple, tokenized.collect()))
    return fit_license_model(labelled, [row.words for row in negatives.collect()])


def _predict_family(
    ngrams: Column, paragraph_index: Column, model: LicenseModel
) -> Column:
    """Compute a paragraph's ``family``, ``probability`` and ``similarity`` from its n-grams."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    templates_by_family = nested_literal(
        model.templates, "map<string, array<array<string>>>"
    )

    def add_weights(logits: Column, ngram: Column) -> Column:
        return zip_with(logits, weights[ngram], lambda logit, weight: logit + weight)

    def containment(template: Column) -> Column:
        return size(array_intersect(template, ngrams)) / size(template)

    def build_prediction(logits: Column, max_logit: Column) -> Column:
        probability = 1 / aggregate(
            logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit)
        )
        top_family = element_at(
            lit(model.families), array_position(logits, max_logit).cast("int")
        )
        family = when(probability >= model.min_probability, top_family).otherwise(
            UNKNOWN
        )
        return struct(
            paragraph_index.alias("paragraph"),
            family.alias("family"),
            F.round(probability, 6).alias("probability"),
            array_max(transform(templates_by_family[top_family], containment)).alias(
                "similarity"
            ),
        )

    return let(
        aggregate(ngrams, nested_literal(model.biases, "array<double>"), add_weights),
        lambda logits: let(
            array_max(logits), lambda max_logit: build_prediction(logits, max_logit)
        ),
    )


def _classify_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    """Return a row per paragraph with a known family, or one unknown row if a document has none."""

    def classify(words: Column, index: Column) -> Column:
        features = F.filter(
            _extract_ngrams(words), lambda ngram: is_in(ngram, model.weights)
        )
        has_cue = exists(words, lambda word: is_in(word, model.cues))
        return when(
            has_cue, let(features, lambda ngrams: _predict_family(ngrams, index, model))
        )

    predictions = transform(
        split(text_or_empty(), PARAGRAPH_BREAK),
        lambda text, index: let(_tokenize(text), lambda words: classify(words, index)),
    )
    notices = F.filter(predictions, lambda prediction: prediction["family"] != UNKNOWN)
    is_confirmed = coalesce(col("similarity") >= min_similarity, lit(False))
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", inline_outer(notices))
        .fillna({"family": UNKNOWN})
        .withColumn("confirmed", is_confirmed)
        .distinct()
    )


def find_license_notices(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Return each paragraph that the classifier assigns to a licence family.

    The output columns are ``doc_id``, the zero-based ``paragraph`` index, ``family``, calibrated
    ``probability``, ``similarity`` (the fraction of a template's n-grams found in the paragraph,
    for the family's best match) and ``confirmed`` (``similarity >= min_similarity``).
    """
    return _classify_paragraphs(docs, model, min_similarity).filter(
        col("family") != UNKNOWN
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Scan the full text of each document and summarise the detected licences per ``doc_id``.

    ``license`` is the most probable confirmed family, or ``unknown``, and comes with its
    ``probability`` and ``similarity``; ties go to the earlier paragraph. ``families`` lists all
    confirmed families, ``n_notices`` counts their paragraphs, and ``unconfirmed`` lists, for
    manual review, the families predicted for a paragraph without a template match.

    Null and empty texts are unknown. Rows are grouped by id, with null ids forming one group, and
    duplicate rows count once. Other columns are ignored. Empty input returns an empty result.
    """
    confirmed = col("confirmed")
    family = col("family")
    sort_key = struct(
        -col("probability"), "paragraph", family, "probability", "similarity"
    )
    best_match = F.min(when(confirmed, sort_key))
    is_unconfirmed = ~confirmed & (family != UNKNOWN)
    return (
        _classify_paragraphs(docs, model, min_similarity)
        .groupBy("doc_id")
        .agg(
            coalesce(best_match["family"], lit(UNKNOWN)).alias("license"),
            best_match["probability"].alias("probability"),
            best_match["similarity"].alias("similarity"),
            sort_array(collect_set(when(confirmed, family))).alias("families"),
            count_if(confirmed).alias("n_notices"),
            sort_array(collect_set(when(is_unconfirmed, family))).alias("unconfirmed"),
        )
    )
