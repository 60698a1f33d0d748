"""Tests for embedding deduplication against a brute-force pairwise reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderline.llm.embedding_dedup import group_similar_vectors
from orderline.llm.product_quantizer import ProductQuantizer, compute_candidate_mask
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import find_connected_components, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_duplicate_groups(rows):
    valid_vectors = [
        (
            row_idx,
            normalize_vectors(np.array(vector, np.float32).astype(float)),
            (label, len(vector)),
        )
        for row_idx, (_, vector, label) in enumerate(rows)
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    ]
    links = [
        (left, right)
        for (left, a, left_key), (right, b, right_key) in combinations(valid_vectors, 2)
        if left_key == right_key and a @ b >= 0.98
    ]
    ids = [row[0] for row in rows]
    n_links = Counter(np.ravel(links))
    component_ids = find_connected_components(
        ids, [(ids[left], ids[right]) for left, right in links]
    )
    return [
        (i, n_links[row_idx], component_ids[i], i == component_ids[i])
        for row_idx, i in enumerate(ids)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(120, 20))
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(0, 120, 400)])
    vectors = centroids[cluster_ids] + rng.normal(scale=0.14, size=(600, 20))
    vectors *= rng.uniform(0.1, 9, size=(600, 1))
    labelled = [(vector.tolist(), int(rng.random() < 0.2)) for vector in vectors]
    first, ones = labelled[0][0], [1.0] * 20
    labelled += [labelled[0]] * 30 + [
        (first, None),
        (first, None),
        (first, 7),
        (first[:5], 0),
    ]
    labelled += [
        (first + [0.0], 0),
        (first + [0.01], 0),
        ([1e30] * 20, 0),
        ([1e-30] * 20, 0),
    ]
    for edge_case in [
        None,
        [],
        [0.0] * 20,
        *([value, *ones[1:]] for value in (None, np.nan, np.inf, -0.0)),
    ]:
        labelled += [(edge_case, 0)] * 2
    rows = [(int(i), *row) for i, row in zip(rng.permutation(len(labelled)), labelled)]
    return [*rows, rows[300]]


@pytest.mark.parametrize(
    "settings", [{}, {"tile_size": 40, "max_sample": 50, "n_lists": 9}]
)
def test_groups_match_brute_force_reference(spark, rows, settings):
    embeddings = add_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, [*rows, (None, *rows[0][1:])])
    )
    expected = [*reference_duplicate_groups(rows), (None, 0, None, False)]
    assert_same_rows(group_similar_vectors(embeddings, **settings).collect(), expected)


def test_index_prunes_most_pairs_with_full_recall():
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            originals,
            normalize_vectors(originals + rng.normal(scale=0.023, size=(1500, 64))),
        ]
    )
    index = ProductQuantizer.fit(
        rng.permutation(vectors)[:1000], n_lists=50, n_subspaces=8
    )
    points = index.project(vectors)
    list_ids, codes, errors = index.encode(points)
    probes = index.probes(points, list_ids, 0.2)
    is_candidate = np.zeros((3000, 3000), bool)
    for list_id in range(50):
        member_mask = list_ids == list_id
        query_mask = probes[:, list_id]
        tables = index.distance_tables(points[query_mask], list_id)
        candidate_mask = compute_candidate_mask(
            tables, codes[member_mask], errors[member_mask], 0.2
        )
        is_candidate[np.ix_(member_mask, query_mask)] = candidate_mask
    is_link = vectors @ vectors.T >= 0.98
    assert is_link.sum() > 5000 and (is_candidate | is_candidate.T)[is_link].all()
    assert probes.mean() < 0.25 and is_candidate.mean() < 0.005


def test_handles_empty_input_and_no_valid_vectors(spark):
    assert (
        group_similar_vectors(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )
    invalid_df = create_df(spark, EMBEDDINGS_SCHEMA, [(4, None, 1)])
    assert group_similar_vectors(invalid_df).collect() == [(4, 0, 4, True)]


def test_rows_with_duplicate_ids_are_compared_as_separate_vectors(spark):
    cases = [
        ((1, [1.0, 0.0], 1), (0, 1)),
        ((1, [0.0, 1.0], 2), (1, 1)),
        ((2, [1.0, 0.01], 2), (0, 2)),
        ((3, [0.01, 1.0], 2), (1, 1)),
        ((4, [-1.0, 0.0], 1), (1, 4)),
        ((4, [-1.0, 0.01], 1), (1, 4)),
        ((3, [1.0, 1.0], 1), (0, 3)),
        ((1, [1.0, 0.0, 0.0], 1), (0, 1)),
    ]
    rows = [row for row, _ in cases]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    actual = group_similar_vectors(embeddings).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(actual.collect()) == sorted(
        (row[0], *expected) for row, expected in cases
    )
