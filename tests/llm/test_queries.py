"""Tests for the corpus queries on the sample tables against SQL or Python references."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from orderline.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import fetch_spec_rows
from tests.llm.test_packing import expected_pieces, sequence_lengths
from tests.llm.test_repeats import outcome
from tests.llm.test_simhash import reference_duplicate_groups


@pytest.fixture(scope="module")
def tables(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def sha256_hex(content):
    return sha256(content).hexdigest()


def assert_jvm_only_plan(df, capsys):
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|NestedLoop", capsys.readouterr().out
    )


def test_substring_dedup(spark, tables):
    actual = queries.substring_dedup(spark, tables).collect()
    assert_same_rows(actual, fetch_spec_rows(tables, "first_occurrence_words"))


def test_quality_rules(spark, tables, capsys):
    result = queries.quality_rules(spark, tables)
    base_counts = [row[:7] for row in result.collect()]
    assert_same_rows(base_counts, fetch_spec_rows(tables, "base_quality_counts"))
    assert_jvm_only_plan(result, capsys)


def test_embedding_dedup(spark, tables):
    actual = queries.embedding_dedup(spark, tables).collect()
    assert_same_rows(actual, fetch_spec_rows(tables, "cosine_groups"))


def test_packing(spark, tables, texts):
    packed = queries.packing(spark, tables).collect()
    expected = expected_pieces(texts, queries.WORD_TOKENIZER, 2048)
    assert_same_rows([row[:5] for row in packed], expected)
    assert np.mean(sequence_lengths(packed)) > 0.98 * 2048


def test_license_scan(spark, tables, texts, capsys):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
    }
    keywords["proprietary"] = "rights reserved"
    result = queries.license_scan(spark, tables)
    expected = [
        (i, [family for family, keyword in keywords.items() if keyword in text])
        for i, text in texts
    ]
    assert_same_rows(result.select("doc_id", "families").collect(), expected)
    assert_jvm_only_plan(result, capsys)


def test_sentencepiece_round_trip(spark, tables, texts):
    processor = SentencePieceProcessor(queries.get_tokenizer_path(queries.PIECE_MODEL))
    expected = []
    for doc_id, text in texts:
        ids = processor.encode(text, add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        decoded = processor.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(serialized_ids.encode()),
                sha256_hex(decoded.encode()),
            )
        )
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, tables).collect(), expected
    )


def test_simhash_dedup(spark, tables, texts):
    expected = [
        (i, f"{fingerprint % 2**64:016x}", *group)
        for i, fingerprint, *group in reference_duplicate_groups(texts)
    ]
    assert_same_rows(queries.simhash_dedup(spark, tables).collect(), expected)


def test_suffix_array_dedup(spark, tables, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts}
    expected = []
    window_counts = Counter(
        text[i : i + 200] for text in encoded.values() for i in range(len(text) - 199)
    )
    for doc_id, text in encoded.items():
        retained, spans = outcome(
            text, 200, lambda window: window_counts[bytes(window)] > 1
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(retained),
                len(spans),
                sha256_hex(bytes(retained)),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, tables).collect(), expected)


@pytest.mark.parametrize(
    "query, good",
    [(queries.perplexity_quality, "quality == 1"), (queries.toxicity, "toxic == 0")],
)
def test_classifiers_on_held_out_labels(spark, samples, tmp_path, query, good):
    labels = pq.read_table(samples / "sf0.1/labels.parquet")
    pq.write_table(labels[1000:], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1/documents.parquet")
    predictions = query(spark, str(tmp_path)).select("doc_id", "kept").toArrow()
    held_out = labels[:1000].join(predictions, "doc_id").to_pandas()
    texts = (
        pq.read_table(tmp_path / "documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    # Flag documents whose text, including any toxic content, was replaced by repeated benign words.
    held_out["is_chant"] = [
        bool(re.search(r"( \S+)\1{9}", texts[i])) for i in held_out.doc_id
    ]
    assert held_out.query(good).kept.mean() >= 0.99
    assert held_out.query(f"not ({good}) and not is_chant").kept.mean() <= 0.05
