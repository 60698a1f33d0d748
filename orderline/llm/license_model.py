"""Train a classifier that predicts a paragraph's licence family from its word n-grams."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from orderline.llm.fitting import SparseRows, minimize
from orderline.llm.license_templates import UNKNOWN

# A labelled example: (licence family, paragraph words).
Example = tuple[str, Sequence[str]]

_EXAMPLES_PER_FAMILY = 120
_L2_PENALTY = 0.05
_CONFIDENCE_LEVELS = np.arange(0.5, 0.951, 0.05)


@dataclass(frozen=True)
class LicenseModel:
    """A multinomial logistic regression with unknown as its first, reference class (logit 0).

    ``biases`` and ``weights`` are already divided by the calibrated temperature. Predictions below
    ``min_probability`` are treated as unknown. A paragraph with none of the ``cues`` is guaranteed
    to be classified as unknown. ``templates`` holds the n-grams of each family's notices. Common
    words come first in ``weights`` because Spark map lookups are linear scans.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    min_probability: float
    cues: list[str]
    templates: dict[str, list[list[str]]]


def extract_ngrams(words: Sequence[str]) -> list[str]:
    """Return the distinct unigrams and bigrams in sorted order."""
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def _augment_examples(
    notices: Sequence[Example],
    background_texts: Sequence[Sequence[str]],
    rng: random.Random,
) -> Iterator[Example]:
    """Oversample notices to balance families, randomly masking a word or adding surrounding text."""
    by_family = defaultdict(list)
    for family, words in notices:
        by_family[family].append(words)
    families_per_word = Counter(
        word
        for family_notices in by_family.values()
        for word in set().union(*family_notices)
    )
    for family, family_notices in by_family.items():
        for i in range(
            max(
                _EXAMPLES_PER_FAMILY * (3 if family == UNKNOWN else 1),
                len(family_notices),
            )
        ):
            words = list(family_notices[i % len(family_notices)])
            position = rng.randrange(len(words))
            if (
                len(words) > 4
                and families_per_word[words[position]] > 4
                and rng.random() < 0.5
            ):
                words[position] = ""
            context = (
                list(rng.choice(background_texts))
                if background_texts and rng.random() < 0.5
                else []
            )
            insert_at = rng.randint(0, len(context))
            yield family, context[:insert_at] + words + context[insert_at:]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _logits(features: SparseRows, parameters: np.ndarray) -> np.ndarray:
    """Compute logits. ``parameters`` has one row per family: n-gram weights, then the bias."""
    return np.stack([features.times(row) + row[-1] for row in parameters], axis=1)


def _fit(features: SparseRows, labels: np.ndarray, n_families: int) -> np.ndarray:
    def loss_fn(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        probs = _softmax(_logits(features, parameters))
        cross_entropy = -np.log(probs[np.arange(len(labels)), labels] + 1e-300).sum()
        errors = (probs - np.eye(n_families)[labels]).T.copy()
        gradients = np.stack(
            [np.append(features.transposed_times(e), e.sum()) for e in errors]
        )
        gradients[:, :-1] += _L2_PENALTY * parameters[:, :-1]
        gradients[0] = 0
        return (
            cross_entropy + _L2_PENALTY / 2 * np.square(parameters[:, :-1]).sum(),
            gradients,
        )

    curvature = 1 + np.append(features.squared_norms(), len(labels))
    return minimize(
        loss_fn, np.zeros((n_families, len(curvature))), curvature, n_steps=80
    )


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, max_error: float
) -> tuple[float, float]:
    """Calibrate the temperature and confidence threshold on held-out logits.

    The temperature maximises the likelihood of Platt's smoothed targets. The threshold is the
    lowest at which non-unknown predictions have an error rate of at most ``max_error``.
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    temperature = min(
        np.geomspace(0.25, 4, 41),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )
    probs = _softmax(logits / temperature)
    predicted = probs.argmax(axis=1)
    for threshold in _CONFIDENCE_LEVELS:
        is_accepted = (predicted > 0) & (probs.max(axis=1) >= threshold)
        if (is_accepted & (predicted != labels)).sum() <= max_error * is_accepted.sum():
            break
    return float(temperature), float(threshold)


def _select_cue_words(
    ngrams: Sequence[str], parameters: np.ndarray, common_words: Iterable[str]
) -> list[str]:
    """Select cue words by greedily excluding common words from the vocabulary.

    A word is excluded only if no family could outscore the unknown class, even given every
    positively weighted n-gram made up of excluded words.
    """
    positive_weights = parameters[1:, :-1].clip(min=0)
    biases = parameters[1:, -1]
    ngram_words = [set(ngram.split()) for ngram in ngrams]
    excluded = set()
    vocabulary = set().union(*ngram_words)
    for word in common_words:
        if word in vocabulary:
            candidate = excluded | {word}
            if (
                biases
                + positive_weights[
                    :, [words <= candidate for words in ngram_words]
                ].sum(axis=1)
                < 0
            ).all():
                excluded = candidate
    return sorted(vocabulary - excluded)


def fit_license_model(
    notices: Sequence[Example],
    background_texts: Sequence[Sequence[str]],
    max_error: float = 0.005,
) -> LicenseModel:
    """Fit the model on notices, including hard negatives, and ``background_texts`` from the corpus.

    A quarter of the examples is held out to calibrate the probabilities and confidence threshold.
    """
    rng = random.Random(0)
    families = [UNKNOWN, *sorted({family for family, _ in notices} - {UNKNOWN})]
    templates = {family: [] for family in families[1:]}
    for family, words in notices:
        templates.get(family, []).append(extract_ngrams(words))
    ngrams = sorted(
        {
            ngram
            for family_notices in templates.values()
            for notice in family_notices
            for ngram in notice
        }
    )
    negatives = [
        (UNKNOWN, words) for words in [*background_texts, *[[]] * _EXAMPLES_PER_FAMILY]
    ]
    examples = [*_augment_examples(notices, background_texts, rng), *negatives]
    rng.shuffle(examples)

    def vectorize(subset: Sequence[Example]) -> tuple[SparseRows, np.ndarray]:
        features = SparseRows.of(
            [dict.fromkeys(extract_ngrams(words), 1.0) for _, words in subset], ngrams
        )
        return features, np.array([families.index(family) for family, _ in subset])

    n_held_out = len(examples) // 4
    parameters = _fit(*vectorize(examples[n_held_out:]), len(families))
    held_out, labels = vectorize(examples[:n_held_out])
    temperature, min_probability = _calibrate(
        _logits(held_out, parameters), labels, max_error
    )
    parameters = (parameters / temperature).round(4)
    doc_frequencies = Counter(
        word for words in background_texts for word in sorted(set(words))
    )
    return LicenseModel(
        families=families,
        biases=parameters[:, -1].tolist(),
        weights=dict(
            sorted(
                zip(ngrams, parameters.T.tolist()),
                key=lambda item: -doc_frequencies[item[0]],
            )
        ),
        min_probability=min_probability,
        cues=_select_cue_words(
            ngrams, parameters, (word for word, _ in doc_frequencies.most_common())
        ),
        templates=templates,
    )
