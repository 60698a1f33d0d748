"""Tests for base counts against a Python reference and divergence rules on synthetic low-quality text."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from orderline.llm.quality_rules import apply_quality_rules, jensen_shannon_distance
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def base_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    counts = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return *counts, len(lines) - len(set(lines)), n_repeat, failed


def test_base_counts_match_reference_on_edge_cases(spark):
    rng = Random(1)
    boundary_text = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-4],
        "a a a a a",
        "a a a a a a",
    ]
    texts.append("x\r\nx\nx\n \n ")
    texts += ["".join(rng.choices("aab#| \n\n  ", k=200)) for _ in range(30)]
    rows = [
        *enumerate([*texts, generate_text(rng, 50_000)]),
        (0, None),
        (None, "no id"),
    ]
    actual = apply_quality_rules(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:7] for row in actual], [(i, *base_counts(t or "")) for i, t in rows]
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_divergence_rules_reject_language_outliers_and_skip_short_texts(spark):
    rng = Random(2)
    substitute_letters = lambda text: text.translate(str.maketrans("aeiot", "äéïøþ"))
    generate_long_words = lambda n: [
        word for word in generate_text(rng, 4 * n).split() if len(word) > 4
    ][:n]
    rows = [(generate_text(rng, rng.randint(20, 600)), "en", None) for _ in range(60)]
    rows += [
        (substitute_letters(generate_text(rng, 300)), None, None) for _ in range(20)
    ]
    rows += [
        (generate_text(rng, 200), "alone", None),
        (" ".join(generate_long_words(30)), "en", None),
        (" ".join(generate_long_words(300)), "en", "word_distance"),
        (substitute_letters(generate_text(rng, 300)), "en", "word_distance"),
        (generate_text(rng, 200).upper(), "en", "class_distance"),
        (generate_text(rng, 200).replace(" ", "### "), "en", "class_distance"),
        (" ".join(map(str, range(200))), None, "class_distance"),
        ("too short", "only junk", "base"),
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, lang) for i, (text, lang, _) in enumerate(rows)],
    )
    result = apply_quality_rules(docs)
    actual = sorted(result.collect())
    assert [(row.reason, row.kept) for row in actual] == [
        (reason, not reason) for *_, reason in rows
    ]
    assert all((row.word_distance is None) == (row.n_words < 50) for row in actual)


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([3, 1], [30, 10]), ([5, 0], [0, 2]), ([1, 1], [1, 0]), ([0, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    ]
    expected_distance = math.sqrt((0.5 * math.log2(2 / 3) + 0.5 + math.log2(4 / 3)) / 2)
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (0, 1, expected_distance, None)
    )


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
