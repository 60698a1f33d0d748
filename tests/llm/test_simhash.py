"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import explode
from xxhash import xxh64_intdigest

from orderline.llm.simhash import find_similar_fingerprints, group_near_duplicates
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    add_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        .encode()
        .split()
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = find_connected_components(fingerprints, links)
    return [
        (
            doc_id,
            fingerprints[doc_id],
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, _ in rows
    ]


def test_groups_match_reference_on_duplicates_near_duplicates_and_edge_cases(spark):
    rng = Random(1)
    mutated_words = generate_text(rng, 400).split()
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d e", "école", "École"]
    for _ in range(80):
        mutated_words[rng.randrange(400)] = "edit"
        texts += [" ".join(mutated_words), generate_text(rng, 30)]
    texts += [generate_text(rng, 40_000), *[generate_text(rng, 50)] * 90]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += rows[:5]
    docs = add_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    expected = [
        *reference_duplicate_groups(rows),
        (None, reference_fingerprint("no id"), None, False),
    ]
    assert_same_rows(group_near_duplicates(docs, tile_size=2).collect(), expected)


@pytest.mark.parametrize("max_distance", [0, 3, 4, 6])
def test_finds_all_pairs_within_max_distance(spark, max_distance):
    rng, fingerprints = Random(2), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for n_flipped in [0, 1, 2, 3, 4, 4, 4, 4, 5, 6, 6, 7]:
            fingerprints.add(
                to_signed_int64(
                    base ^ sum(1 << b for b in rng.sample(range(64), n_flipped))
                )
            )
    links = find_similar_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints)), max_distance, 2
    )
    actual = set(links.select(explode("neighbours"), "fingerprint").collect())
    assert actual == {
        p
        for p in combinations(sorted(fingerprints), 2)
        if hamming_distance(*p) <= max_distance
    }


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
