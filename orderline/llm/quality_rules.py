"""Text quality filters based on how far a document's statistics deviate from its language's.

Uses only the DataFrame API. The texts are scanned twice and never shuffled: once to find each
language's common words, and once to reduce every document to counts and two small histograms.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderline.llm.columns import WHITESPACE_CHARS, let, text_or_empty, words
from orderline.llm.workers import ensure_parallelism
from orderline.operators.joins import broadcast_if_small, join_lookup
from orderline.operators.ordered import top_k_per_group
from orderline.workspace import materialize, release_materialized

SYMBOLS = "#*$%&|<>"

# The other three classes are whitespace, lowercase or caseless letters, and a catch-all.
_RARE_CHAR_CLASSES = [
    f"[{SYMBOLS}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    rf"[\p{{P}}&&[^{SYMBOLS}]]",
]
_NON_UPPERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

_POSITION_BITS = 31
_MAX_BROADCAST_LANGUAGES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them fall in repeated windows of ``repeat_window`` words.

    A language's common words are its ``n_common_words`` most frequent words of at most
    ``common_word_letters`` lowercase or caseless letters. Distances are Jensen-Shannon distances
    in [0, 1]. The histograms are evaluated only with at least ``min_class_chars`` characters and
    ``min_histogram_words`` words, respectively. Each threshold is relaxed by ``noise_factor``
    times the sampling noise expected at the text's word count.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    n_common_words: int = 16
    common_word_letters: int = 4
    max_class_distance: float = 0.18
    max_word_distance: float = 0.22
    min_class_chars: int = 50
    min_histogram_words: int = 50
    noise_factor: float = 2.0


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries whose key is not unique. Sorting must make equal keys adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def _window_hashes(tokens: Column, width: int) -> Column:
    """Hash every sliding window by combining overlapping subwindows of doubling length."""

    def combine_hashes(hashes: Column, span: int, step: int) -> Column:
        n_windows = size(hashes) - step
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, 1 + step, n_windows)
        return zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, span))
        )

    hashes, span = transform(tokens, lambda word: xxhash64(word)), 1
    while span < width:
        step = min(span, width - span)
        hashes, span = (
            let(hashes, partial(combine_hashes, span=span, step=step)),
            span + step,
        )
    return hashes


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Hashing narrows the search to a few candidate windows, and only those are compared as strings.
    """

    def decode_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = concat_ws(" ", F.slice(tokens, start + 1, width))
        return struct(text.alias("text"), start.alias("start"))

    def add_coverage(acc: Column, start: Column) -> Column:
        return array(acc[0] + least(start - acc[1], lit(width)), start)

    def count_covered_words(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda value, i: shiftleft(value, _POSITION_BITS) + i
        )
        candidates = _find_duplicate_entries(
            packed, lambda entry: shiftright(entry, _POSITION_BITS)
        )
        repeats = _find_duplicate_entries(
            transform(candidates, decode_window), lambda entry: entry["text"]
        )
        n_covered = aggregate(
            sort_array(repeats["start"]), lit([0, -width]), add_coverage
        )[0]
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    can_repeat = size(tokens) > width
    return when(
        can_repeat, let(_window_hashes(tokens, width), count_covered_words)
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _char_class_histogram(text: Column, word_chars: Column) -> Column:
    """Count characters by class, with symbols in the first bin.

    Rare classes are matched after stripping whitespace and lowercase or caseless letters.
    """

    def build_histogram(residual: Column) -> Column:
        remainders = [
            regexp_replace(residual, f"{regex}+", "") for regex in _RARE_CHAR_CLASSES
        ]
        rare_counts = [length(residual) - length(remainder) for remainder in remainders]
        common_counts = [length(text) - word_chars, word_chars - length(residual)]
        return let(
            array(*rare_counts),
            lambda counts: concat(
                counts, array(*common_counts, length(residual) - _array_sum(counts))
            ),
        )

    # Java matches an enumerated character class by table lookup, far faster than Unicode properties.
    stripped = regexp_replace(text, f"[ {ascii_lowercase}]+", "")
    return let(
        regexp_replace(stripped, f"[{WHITESPACE_CHARS}{_NON_UPPERCASE_LETTERS}]+", ""),
        build_histogram,
    )


def _word_histogram(
    tokens: Column, common_words: Column, rules: QualityRules
) -> Column:
    """Count occurrences of each common word, with a final bin for all other words."""

    def build_histogram(padded_text: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            padded_word = concat(lit(" "), word, lit(" "))
            removed_bytes = octet_length(padded_text) - octet_length(
                replace(padded_text, padded_word)
            )
            return (removed_bytes / octet_length(padded_word)).cast("long")

        return let(
            transform(common_words, count_occurrences),
            lambda counts: array_append(counts, size(tokens) - _array_sum(counts)),
        )

    short_words = F.filter(
        tokens, lambda word: length(word) <= rules.common_word_letters
    )
    return let(
        lower(concat(lit(" "), concat_ws("  ", short_words), lit(" "))), build_histogram
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms, or null if either is empty.

    Ranges from 0 for identical distributions to 1.
    """

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: when(
                total > 0, transform(histogram, lambda count: count / total)
            ),
        )

    def divergence_term(p: Column, q: Column) -> Column:
        return (
            sum(when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q))
            / 2
        )

    terms = zip_with(normalize(counts), normalize(other_counts), divergence_term)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, term: total + term)))


def find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``lang`` with an array of its ``common`` words, counted over all documents."""
    word = col("word")
    word_counts = (
        docs.select("lang", explode(words(text_or_empty())).alias("word"))
        .filter(length(word) <= rules.common_word_letters)
        .filter(word.rlike(rf"\A(?:[a-z]++|[{_NON_UPPERCASE_LETTERS}]++)\z"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_k_per_group(
        word_counts, ["lang"], [desc("count"), word], rules.n_common_words, "place"
    )
    return top_words.groupBy("lang").agg(sort_array(collect_list(word)).alias("common"))


def _build_document_profiles(
    docs: DataFrame, vocabularies: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the base-rule counts and both histograms for each document."""
    text = text_or_empty()
    common_words = coalesce("common", array().cast("array<string>"))

    def build_profile(tokens: Column, word_chars: Column) -> Column:
        return struct(
            size(tokens).cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(tokens, rules.repeat_window)
            .cast("long")
            .alias("n_repeat_words"),
            _char_class_histogram(text, word_chars).alias("class_counts"),
            _word_histogram(tokens, common_words, rules).alias("word_counts"),
        )

    profile = let(
        words(text),
        lambda tokens: let(
            length(concat_ws("", tokens)),
            lambda n_chars: build_profile(tokens, n_chars),
        ),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        join_lookup(
            docs, broadcast_if_small(vocabularies, _MAX_BROADCAST_LANGUAGES), ["lang"]
        )
        .select("doc_id", "lang", inline(array(profile)))
        .withColumn("n_symbols", col("class_counts")[0])
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    )


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Sum the character-class and word histograms of the given profiles by language."""

    def sum_bins(histogram_col: str, n_bins: int) -> Column:
        return array_compact(
            array(*[F.sum(get(histogram_col, i)) for i in range(n_bins)])
        )

    return profiles.groupBy("lang").agg(
        sum_bins("class_counts", _N_CHAR_CLASSES).alias("class_reference"),
        sum_bins("word_counts", rules.n_common_words + 1).alias("word_reference"),
    )


def _evaluate_profiles(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Evaluate all profiles against per-language histograms built from ``reference_profiles``."""
    references = materialize(_build_reference_histograms(reference_profiles, rules))
    scored = join_lookup(
        profiles, broadcast_if_small(references, _MAX_BROADCAST_LANGUAGES), ["lang"]
    )
    thresholds = {
        "class": (rules.max_class_distance, rules.min_class_chars),
        "word": (rules.max_word_distance, rules.min_histogram_words),
    }
    reason = when(col("base_failed"), "base")
    for kind, (max_distance, min_size) in thresholds.items():
        counts = col(f"{kind}_counts")
        sample_size = _array_sum(col(f"{kind}_counts"))
        distance = jensen_shannon_distance(counts, col(f"{kind}_reference"))
        meets_min_size = sample_size >= max(min_size, 1)
        scored = scored.withColumn(f"{kind}_distance", when(meets_min_size, distance))
        # Approximate divergence expected for a sample of n_words drawn from the reference itself.
        sampling_noise = try_divide(size(counts) - 1, 8 * math.log(2) * col("n_words"))
        adjusted_threshold = sqrt(max_distance**2 + rules.noise_factor * sampling_noise)
        reason = reason.when(
            col(f"{kind}_distance") > adjusted_threshold, f"{kind}_distance"
        )
    return scored.withColumn("reason", reason).withColumn(
        "kept", col("reason").isNull()
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each full text against the base rules and two reference histograms for its ``lang``.

    One histogram counts characters by class, the other the language's common words. References are
    built from the corpus in two passes so that low-quality text does not bias them: first from all
    documents that pass the base rules, then from those kept by the first pass.

    Returns per row ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``
    (non-blank lines that duplicate an earlier line); ``n_repeat_words``; ``base_failed``; ``kept``;
    ``class_distance``; ``word_distance``; and the first failed rule as ``reason``.

    Null text is treated as empty and fails the base rules. A null language forms its own group. A
    distance is null, and does not fail its rule, if the text is too short or its language has no
    reference. Word frequency ties are broken lexicographically. Duplicate rows are each counted and
    get the same result; ids may be null. Other columns are ignored. Empty input gives empty output.
    """
    docs = ensure_parallelism(docs.select("doc_id", "lang", "text"))
    vocabularies = materialize(find_common_words(docs, rules))
    profiles = materialize(_build_document_profiles(docs, vocabularies, rules))
    release_materialized(vocabularies)
    first_pass = _evaluate_profiles(profiles, profiles.filter("not base_failed"), rules)
    return _evaluate_profiles(profiles, first_pass.filter("kept"), rules).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "class_distance", "word_distance", "reason"],
    )
