"""Tests for the license scan on notice wordings not seen in training. All notices are synthetic."""

from dataclasses import replace
from random import Random

import pytest

from orderline.llm.license_scan import (
    find_license_notices,
    scan_licenses,
    train_license_model,
)
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LICENSE_NOTICES = {
    "Copyright 2020 Example Ltd. Licensed under the Apache License, Version 2.0.": "apache",
    "This little tool is distributed under the MIT licence, so enjoy it.": "mit",
    "// SPDX-License-Identifier: MIT": "mit",
    "You may share it under the terms of the GNU\nGeneral Public License, version 3.": "gpl",
    "The library is released under the GNU Lesser General Public License, version 3.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "Our code is available under the BSD 3-Clause License; see the file.": "bsd",
    "These files are licensed under the Mozilla Public License 2.0.": "mpl",
    "Photo by Someone, licensed under CC BY 4.0.": "cc-by",
    "Text is available under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "THE DATA IS LICENSED UNDER CC BY-NC 3.0.": "cc-by-nc",
    "The essay is published under CC BY-ND 4.0.": "cc-by-nd",
    "The tables are released under CC0 1.0.": "public-domain",
    "© 2021 Example Press. All Rights Reserved.": "proprietary",
    "The table was reserved, and everyone knew their rights.": "unknown",
    "A fishing license costs 4.0 crowns for the general public.": "unknown",
    "They flew an Apache over MIT.": "unknown",
    "Licensed under the Frobnicate Community License.": "unknown",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    texts = [
        f"{generate_text(rng, 90)}\n{notice}\n\n{generate_text(rng, 40)}"
        for notice in LICENSE_NOTICES
    ]
    return documents(
        spark, enumerate([*texts, *(generate_text(rng, 200) for _ in range(200))])
    )


@pytest.fixture(scope="module")
def model(docs):
    return train_license_model(add_conflicting_columns(docs))


def test_classifies_held_out_notices_and_labels_prose_unknown(docs, model):
    actual = sorted(scan_licenses(docs, model).collect())
    assert [row.license for row in actual] == [
        *LICENSE_NOTICES.values(),
        *["unknown"] * 200,
    ]
    matched = [row for row in actual if row.families]
    assert all(
        row.probability >= model.min_probability and row.similarity >= 0.6
        for row in matched
    )


def test_cue_prefilter_does_not_change_results(docs, model):
    unigrams = [ngram for ngram in model.weights if " " not in ngram]
    assert "the" in unigrams and "the" not in model.cues
    unfiltered = find_license_notices(docs, replace(model, cues=unigrams))
    assert_same_rows(find_license_notices(docs, model).collect(), unfiltered.collect())


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs = documents(
        spark, [(1, "Licensed, we think, under the Apache thing, version 2.0 maybe.")]
    )
    (row,) = scan_licenses(docs, model, min_similarity=0.9).collect()
    assert (row.license, row.families, row.unconfirmed) == ("unknown", [], ["apache"])


def test_handles_edge_case_rows(spark, model):
    dual_license_text = (
        generate_text(Random(2), 30_000)
        + "\nAll rights reserved.\nReleased under the MIT License."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, dual_license_text),
        (50, dual_license_text),
        (None, "All rights reserved.\n" * 3),
    ]
    actual = scan_licenses(add_conflicting_columns(documents(spark, rows)), model)
    expected = [(50, ["mit", "proprietary"], 2), (None, ["proprietary"], 3)]
    expected += [(doc_id, [], 0) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert_same_rows(
        actual.select("doc_id", "families", "n_notices").collect(), expected
    )


def test_custom_examples_add_license_family_with_empty_corpus(spark):
    examples = [
        ("frob", "Licensed under the Frobnicate Community License"),
        (None, "x"),
        ("y", ""),
    ]
    empty_df = documents(spark, [])
    model = train_license_model(
        empty_df, create_df(spark, "family string, text string", examples)
    )
    assert scan_licenses(empty_df, model).collect() == []
    docs = documents(
        spark, [(1, "It is licensed under the Frobnicate Community License.")]
    )
    assert scan_licenses(docs, model).first().license == "frob"
