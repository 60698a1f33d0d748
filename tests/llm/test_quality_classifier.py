"""Tests for the sharded Kneser-Ney model: parity with the textbook formulas and quality filtering."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderline.llm import arrays
from orderline.llm.kneser_ney import (
    UNKNOWN_SPELLINGS,
    estimate_discounts,
    compute_perplexities,
    train_language_model,
)
from orderline.llm.quality_classifier import (
    classify_by_perplexity,
    threshold_by_language,
)
from orderline.llm.symbols import Words
from orderline.llm.vocabulary import FIRST_WORD_ID, START_TOKEN_ID
from tests.builders import create_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def extract_trigrams(text, vocabulary):
    tokens = [
        START_TOKEN_ID,
        START_TOKEN_ID,
        *vocabulary.tokens(Words(pa.array([text], pa.string()))).tolist(),
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceTrigramModel:
    def __init__(self, trigram_counts, discounts, size):
        self.counts = {3: trigram_counts}
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.after = defaultdict(list)
        self.discounts = discounts
        self.size = size
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.after[ngram[:-1]].append(count)

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.size - 1)
        backoff_prob = self.probability(ngram[1:])
        context_counts = self.after[ngram[:-1]]
        discount = lambda count: self.discounts[len(ngram)][min(count, 3)]
        ngram_count = self.counts[len(ngram)][ngram]
        backoff_mass = sum(map(discount, context_counts))
        return (
            (ngram_count - discount(ngram_count) + backoff_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def surprise(self, ngram):
        return -math.log(
            self.probability(ngram) / UNKNOWN_SPELLINGS ** (ngram[-1] < FIRST_WORD_ID)
        )


def test_sharded_scores_match_reference_model(spark):
    rng = Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 14),
        *(generate_text(rng, 150) for _ in range(40)),
    ]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), FIRST_WORD_ID + 150, 500
    )
    vocabulary = model.layout.vocabulary
    counts = Counter(
        ngram for text in train_texts for ngram in extract_trigrams(text, vocabulary)
    )
    reference = ReferenceTrigramModel(counts, model.discounts, len(vocabulary))
    assert model.layout.n_shards > 10
    for order, ngram_counts in reference.counts.items():
        counts_of_counts = map([*ngram_counts.values()].count, (1, 2, 3, 4))
        assert model.discounts[order] == pytest.approx(
            estimate_discounts(counts_of_counts)
        )
    for context in [
        (START_TOKEN_ID, START_TOKEN_ID),
        (FIRST_WORD_ID, FIRST_WORD_ID + 1),
        (2, 2),
    ]:
        total = sum(
            reference.probability((*context, token))
            for token in range(1, len(vocabulary))
        )
        assert total == pytest.approx(1)

    seen_text = train_texts[len(EDGE_CASE_TEXTS)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 3000)], -4),
        (None, "no id"),
        (2**62, seen_text),
    ]
    docs = documents(spark, [*rows, (99, seen_text)]).withColumn(
        "seen", col("doc_id") == 99
    )
    expected = {
        i: list(map(reference.surprise, extract_trigrams(text, vocabulary)))
        for i, text in rows
    }
    expected[99] = [
        ReferenceTrigramModel(
            counts - Counter([ngram]), model.discounts, len(vocabulary)
        ).surprise(ngram)
        for ngram in extract_trigrams(seen_text, vocabulary)
    ]
    actual = compute_perplexities(
        docs, model, "seen", n_waves=2, task_words=150
    ).collect()
    assert {row.doc_id: row[1:] for row in actual} == {
        i: pytest.approx((len(surprisals), np.mean(surprisals)))
        for i, surprisals in expected.items()
        if surprisals
    }


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2])
    assert estimate_discounts([5, 0, 0, 0]) == pytest.approx([0, 0.5, 1, 1.5])


def test_keeps_held_out_prose_and_rejects_low_quality_text(spark):
    rng = Random(2)
    good_texts = [generate_text(rng, rng.randint(30, 400)) for _ in range(150)] + [
        generate_text(rng, 30_000)
    ]
    bad_texts = [
        generate_text(rng, 100).upper(),
        generate_text(rng, 100).replace(" ", "%%% "),
        None,
        "",
        " ",
    ]
    bad_texts.append(" ".join("".join(rng.choices("qxzjw", k=12)) for _ in range(80)))
    rows = [
        (i, text, "en" if i % 3 else None)
        for i, text in enumerate(good_texts + bad_texts)
    ]
    docs = add_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*rows, rows[100], (None, good_texts[120], "en")]
        )
    )
    trusted_df = create_df(spark, "doc_id long", zip([*range(80), 0, None, 5000]))
    actual = classify_by_perplexity(docs, trusted_df, n_waves=2).collect()
    assert len(actual) == len(rows) + 2
    assert sorted(row.doc_id for row in actual if not row.kept) == list(
        range(len(good_texts), len(rows))
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)


def test_thresholds_per_language_and_keeps_ties(spark):
    scores_by_lang = {"en": [1.0, 2.0, 2.0, 2.0, 3.0], None: [7.0, 8.0, 9.0, None]}
    rows = [
        (lang, score) for lang, scores in scores_by_lang.items() for score in scores
    ]
    result = threshold_by_language(
        create_df(spark, "lang string, log_perplexity double", rows), 0.5, 1
    )
    assert {row.log_perplexity for row in result.filter("not kept").collect()} == {
        3,
        9,
        None,
    }


def test_handles_empty_input_and_empty_trusted_set(spark):
    empty_trusted_df = create_df(spark, "doc_id long", [])
    assert (
        classify_by_perplexity(
            documents(spark, []), empty_trusted_df, n_waves=1
        ).collect()
        == []
    )
    docs = documents(spark, [(1, "some words"), (2, "$$$ ###")])
    assert (
        classify_by_perplexity(docs, empty_trusted_df, n_waves=1).filter("kept").count()
        == 2
    )


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)), min_size=1
    )
)
def test_compressed_columns_round_trip(rows):
    columns = np.array(rows, np.int64).T
    assert np.array_equal(arrays.unpack(arrays.compress_columns(*columns)), columns)
