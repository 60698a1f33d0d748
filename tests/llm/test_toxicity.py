"""Test the ordinal toxicity model on held-out rows. The insults are synthetic nonsense words."""

from random import Random

import numpy as np
import pytest

from orderline.llm.fitting import SparseRows
from orderline.llm.toxicity import (
    ToxicityModel,
    fit_ordinal,
    score_toxicity,
    train_toxicity,
)
from tests.builders import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

INSULTS_BY_GRADE = {
    0: ["calm"],
    1: ["grump", "zonk"],
    2: ["blargle", "Blarglers!"],
    4: ["“XYZZY”"],
}
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_graded_text(rng, grade, n_insults=3):
    words = generate_text(rng, rng.randint(20, 200)).split()
    words += rng.choices(INSULTS_BY_GRADE[grade], k=n_insults)
    return " ".join(rng.sample(words, len(words)))


def test_predicts_held_out_grades(spark):
    rng = Random(1)
    grades = rng.choices(list(INSULTS_BY_GRADE), [6, 2, 1, 1], k=600)
    docs_df = add_conflicting_columns(
        documents(
            spark, enumerate(generate_graded_text(rng, grade) for grade in grades)
        )
    )
    edge_case_labels = [(0, None), (None, 1), (9999, 1), (1, 0)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*enumerate(grades[:450]), *edge_case_labels]
    )
    model = train_toxicity(docs_df, labels_df, max_labelled=400)
    assert model.grades == list(INSULTS_BY_GRADE) and model.thresholds == sorted(
        model.thresholds
    )
    held_out = score_toxicity(docs_df.filter("doc_id >= 450"), model).collect()
    assert (
        np.mean([row.severity_grade == grades[row.doc_id] for row in held_out]) >= 0.95
    )
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in held_out])
        < 0.1
    )
    assert all(row.kept == (grades[row.doc_id] == 0) for row in held_out)


def test_split_top_grade_separates_mild_and_severe_toxicity_from_binary_labels(spark):
    rng = Random(2)
    insult_counts = rng.choices([0, 2, 12], [12, 3, 2], k=300)
    docs_df = documents(
        spark, enumerate(generate_graded_text(rng, 1, count) for count in insult_counts)
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, enumerate(int(count > 0) for count in insult_counts[:200])
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, labels_df, split_top_grade=True)
    )
    actual = {
        (insult_counts[row.doc_id], row.severity_grade) for row in scored_df.collect()
    }
    assert actual == {(0, 0), (2, 1), (12, 2)}


def test_edge_case_scores_match_formula_on_full_text(spark):
    model = ToxicityModel(
        {"zonk": 3.0, "blarg*": 2.0}, 0.0, [2.0, 4.0], [0.0, 1.0, 2.0]
    )
    long_text = generate_text(Random(3), 30_000) + " Zonk,zonk blargs"
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, long_text)]
    scored_rows = score_toxicity(
        add_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        score = 3 * np.log(3) + 2 * np.log(2) if row.doc_id is None else 0
        exceedance_probs = 1 / (1 + np.exp(np.array(model.thresholds) - score))
        assert row.grade_probabilities == pytest.approx(
            -np.diff([1, *exceedance_probs, 0])
        )
        assert row.expected_severity == pytest.approx(exceedance_probs.sum())
        assert (row.kept, row.grade) == (score == 0, "mine")


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(4)
    features = rng.poisson(0.4, (6000, 3)).astype(float)
    weights = np.array([2.0, 0.7, 0.0])
    levels = np.searchsorted(
        [1.0, 2.5, 4.0], features @ weights + rng.logistic(size=6000)
    )
    sparse_features = SparseRows(
        *features.nonzero(), features[features > 0], features.shape
    )
    fitted_weights, length_weight, thresholds = fit_ordinal(
        sparse_features, rng.random(6000), levels, penalty=0.1
    )
    assert [*fitted_weights, length_weight, *thresholds] == pytest.approx(
        [*weights, 0, 1, 2.5, 4], abs=0.2
    )


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "zonk")], []), ([(1, None)], [(1, 0)])]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, rows, labels):
    docs_df = documents(spark, rows)
    model = train_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), split_top_grade=True
    )
    actual = (
        score_toxicity(docs_df, model).select("expected_severity", "kept").collect()
    )
    assert actual == [(0, True)] * len(rows)
