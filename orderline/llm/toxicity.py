"""The severity of abuse in a text, by cumulative-link ordinal regression (McCullagh, 1980).

One weight per feature gives a text its score. Ordered thresholds cut that score into grades:
P(grade > k) = sigmoid(score - threshold[k]). Features are the damped counts of words and of their
first letters, which let inflected forms learn from each other.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    log1p,
    map_entries,
    map_from_arrays,
    size,
    struct,
    substring,
    tanh,
    transform,
    try_divide,
    zeroifnull,
)

from orderline.llm.columns import (
    nested_literal,
    is_in,
    let,
    extract_terms,
    text_or_empty,
    with_struct_fields,
)
from orderline.llm.fitting import SparseRows, minimize, sample_by_id
from orderline.llm.workers import ensure_parallelism
from orderline.workspace import materialize, release_materialized

STEM_LETTERS, STEM_MARK = 5, "*"

# A G statistic that chance reaches once in a thousand features.
_G_TEST_CRITICAL_VALUE = 10.83

# Below about so many words, length hardly changes a score.
_SHORT_TEXT_WORDS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """The shared ``weights``, that of the text's length, and ``thresholds`` between ``grades``."""

    weights: dict[str, float]
    length_weight: float
    thresholds: list[float]
    grades: list[float]


def _stem(word: Column) -> Column:
    return substring(word, 1, STEM_LETTERS)


def _extract_features(words: Column) -> Column:
    long_words = F.filter(words, lambda word: length(word) >= STEM_LETTERS)
    stems = transform(long_words, lambda word: concat(_stem(word), lit(STEM_MARK)))
    return concat(words, stems)


def _count_features(features: list[str]) -> Column:
    """A text's ``n_words`` and the ``counts`` of those features that it has."""
    beginnings = {feature[:STEM_LETTERS] for feature in features}

    def counts(found: Column) -> Column:
        different = array_distinct(found)
        times = transform(
            different, lambda f: size(found) - size(array_remove(found, f))
        )
        return map_from_arrays(different, times)

    def profile(words: Column) -> Column:
        likely = F.filter(words, lambda word: is_in(_stem(word), beginnings))
        found = F.filter(
            let(likely, _extract_features), lambda feature: is_in(feature, features)
        )
        return struct(size(words).alias("n_words"), let(found, counts).alias("counts"))

    return let(extract_terms(text_or_empty()), profile)


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """The features that go with toxic texts most clearly, by a G-test on the texts that have them.

    Long texts have more features of every kind, so chance is judged by the toxic texts' share of
    all features rather than of all texts.
    """
    different = array_distinct(
        let(array_distinct(extract_terms(text_or_empty())), _extract_features)
    )
    counted = materialize(
        sample.select("grade", explode(different).alias("feature"))
        .groupBy("feature")
        .agg(count_if(col("grade") > 0).alias("n_toxic"), count("*").alias("n_texts"))
        .filter("n_texts > 1")
    )
    share = (
        counted.agg(try_divide(F.sum("n_toxic"), F.sum("n_texts"))).first()[0] or 0.0
    )
    toxic, texts = col("n_toxic"), col("n_texts")

    def surprise(seen: Column, expected: Column) -> Column:
        return 2 * zeroifnull(seen * log(try_divide(seen, expected)))

    g = surprise(toxic, texts * share) + surprise(texts - toxic, texts * (1 - share))
    telling = counted.filter((toxic > texts * share) & (g >= _G_TEST_CRITICAL_VALUE))
    best = telling.orderBy(g.desc(), "feature").limit(max_features).collect()
    release_materialized(counted)
    return [row.feature for row in best]


def _split_top_grade(grades: np.ndarray, texts: SparseRows) -> np.ndarray:
    """Raise by one those texts of the top grade that have more abusive features than its median."""
    is_top = (grades == grades.max()) & (grades > 0)
    if not is_top.any():
        return grades
    has = texts._replace(values=np.ones_like(texts.values))
    is_abusive = has.transposed_times(grades > 0) >= 0.9 * has.squared_norms()
    amount = texts.times(is_abusive)
    return grades + (is_top & (amount > np.median(amount[is_top])))


def fit_ordinal(
    texts: SparseRows, lengths: np.ndarray, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, length weight and thresholds of greatest likelihood for ``levels`` from 0.

    Weights are not negative and pay a lasso ``penalty``, so that only abuse raises a score. Length
    can only lower it, since a long text has more chance to use a word innocently.
    """
    n_features = texts.shape[1]
    n_thresholds = int(levels.max())
    centre = lengths.mean()
    shortness = centre - lengths

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (leniency,), gaps = np.split(parameters, [n_features, n_features + 1])
        cuts = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = texts.times(weights) + leniency * shortness
        under = cuts[levels] - scores
        over = scores - cuts[levels + 1]
        width = -np.expm1(under + over)
        misfit = np.logaddexp(0, under) + np.logaddexp(0, over) - np.log(width)
        by_under = (1 + np.tanh(under / 2)) / 2 + (1 - width) / width
        by_over = (1 + np.tanh(over / 2)) / 2 + (1 - width) / width
        by_cut = np.bincount(levels, by_under)[1:] - np.bincount(levels, by_over)[:-1]
        by_score = by_over - by_under
        slopes = [
            texts.transposed_times(by_score) + penalty,
            [by_score @ shortness + penalty],
            np.cumsum(by_cut[::-1])[::-1],
        ]
        return misfit.sum() + penalty * (weights.sum() + leniency), np.concatenate(
            slopes
        )

    start = np.concatenate([np.zeros(n_features + 1), np.ones(n_thresholds)])
    lowest = np.concatenate(
        [np.zeros(n_features + 1), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    norms = [
        texts.squared_norms(),
        [shortness @ shortness],
        np.full(n_thresholds, len(levels)),
    ]
    fitted = minimize(loss, start, 1 + np.concatenate(norms), lowest)
    weights, (leniency,), gaps = np.split(fitted, [n_features, n_features + 1])
    return weights, -float(leniency), np.cumsum(gaps) - leniency * centre


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    *,
    split_top_grade: bool = False,
    max_labelled: int = 20_000,
    max_features: int = 500,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit the model on the whole texts of at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and a numeric ``grade``: 0 is harmless, and more is worse. Where
    labels only say yes or no, ``split_top_grade`` parts passing from sustained abuse.

    Labels without a grade, an id or a document are skipped, and of a document's several labels
    the worst counts. With fewer than two grades the model gives every text the one seen, or 0.
    """
    graded = labels.filter(col(grade).isNotNull() & col("doc_id").isNotNull())
    worst = graded.groupBy("doc_id").agg(
        F.max(col(grade).cast("double")).alias("grade")
    )
    chosen = broadcast(sample_by_id(worst, max_labelled))
    sample = materialize(
        ensure_parallelism(docs.select("doc_id", "text")).join(chosen, "doc_id")
    )
    features = _select_features(sample, max_features)
    profiles = sample.select(
        "doc_id", "grade", _count_features(features).alias("profile")
    )
    examples = sorted(
        profiles.dropDuplicates(["doc_id"]).collect(), key=lambda row: row.doc_id
    )
    release_materialized(sample)

    grades = np.array([row.grade for row in examples])
    if len(set(grades)) < 2:
        return ToxicityModel({}, 0.0, [], [float(grades.max(initial=0))])
    texts = SparseRows.of([row.profile.counts for row in examples], features)
    texts = texts._replace(values=np.log1p(texts.values))
    if split_top_grade:
        grades = _split_top_grade(grades, texts)
    scale, levels = np.unique(grades, return_inverse=True)
    lengths = np.log1p([row.profile.n_words / _SHORT_TEXT_WORDS for row in examples])
    weights, length_weight, thresholds = fit_ordinal(texts, lengths, levels, penalty)
    used = {
        feature: float(weight)
        for feature, weight in zip(features, weights)
        if weight > 0
    }
    return ToxicityModel(used, length_weight, thresholds.tolist(), scale.tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Judge each whole text where it lies, with no shuffle and no Python.

    Adds ``grade_probabilities`` in the order of the model's grades, ``expected_severity``,
    ``severity_grade`` (the median grade), ``toxic_probability`` (of a grade above 0) and ``kept``
    (whether that is at most ``max_probability``). Columns of these names are replaced, and all
    others are passed on. A null text is empty and has no features. Rows are judged one by one,
    so ids may be null or repeated. An empty table gives an empty result.
    """
    weights = nested_literal(model.weights, "map<string, double>")

    def score(profile: Column) -> Column:
        length_term = model.length_weight * log1p(
            profile["n_words"] / _SHORT_TEXT_WORDS
        )
        return aggregate(
            map_entries(profile["counts"]),
            length_term,
            lambda total, found: total + weights[found["key"]] * log1p(found["value"]),
        )

    def verdict(value: Column) -> Column:
        above = [
            (1 + tanh((value - threshold) / 2)) / 2 for threshold in model.thresholds
        ]
        at_least = [lit(1.0), *above, lit(0.0)]
        chances = [upper - lower for upper, lower in zip(at_least, at_least[1:])]
        toxic = at_least[sum(grade <= 0 for grade in model.grades)]
        n_passed = sum(((value > cut).cast("int") for cut in model.thresholds), lit(0))
        return struct(
            array(*chances).alias("grade_probabilities"),
            sum(p * grade for p, grade in zip(chances, model.grades)).alias(
                "expected_severity"
            ),
            lit(model.grades)[n_passed].alias("severity_grade"),
            toxic.alias("toxic_probability"),
            (toxic <= max_probability).alias("kept"),
        )

    return with_struct_fields(
        docs, let(let(_count_features(list(model.weights)), score), verdict)
    )
