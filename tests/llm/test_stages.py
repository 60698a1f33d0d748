"""Test the pipeline stages on a corpus with injected defects. The toxic term is synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderline.llm import stages
from orderline.llm.queries import WORD_TOKENIZER
from orderline.workspace import materialize
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.llm.test_packing import expected_pieces

N_CLEAN_DOCS = 100


def write_corpus(data_dir, docs_df, labels):
    schema = "doc_id long, quality int, toxic int"
    pq.write_table(docs_df.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        create_df(docs_df.sparkSession, schema, labels).toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rng = Random(1)
    texts = dict(
        enumerate(
            generate_text(rng, rng.randint(100, 300)) for _ in range(N_CLEAN_DOCS)
        )
    )
    texts[0], unique_suffix = generate_text(rng, 20_000), "novel " + generate_text(
        rng, 150
    )
    toxic = {200 + n: f"{generate_text(rng, 150)} zonk zonk zonk" for n in range(20)}
    low_quality = {
        300: generate_text(rng, 100).replace(" ", "$$$ "),
        301: None,
        302: "",
    }
    duplicates = {400: texts[90], 401: texts[0] + " the end", None: texts[91]}
    overlapping = {500: " ".join(texts[0].split()[100:160]) + " " + unique_suffix}
    rows = [
        *(texts | toxic | low_quality | duplicates | overlapping).items(),
        (95, texts[95]),
    ]
    labels = [(i, 1, 0) for i in range(1, 70)] + [(200 + n, None, 1) for n in range(12)]
    docs_df = add_conflicting_columns(documents(spark, rows))
    data_dir = write_corpus(tmp_path, docs_df, labels)
    expected_dtypes = docs_df.dtypes

    for (_, stage), injected in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, {}]
    ):
        ids_before = {row.doc_id for row in docs_df.select("doc_id").collect()}
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            ids_before - {row.doc_id for row in docs_df.select("doc_id").collect()}
            == injected.keys()
        )
        assert docs_df.dtypes == expected_dtypes
    expected_texts = texts | {500: unique_suffix}
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars", "kept", "n_removed").collect(),
        [
            (doc_id, text, len(text), "mine", "mine")
            for doc_id, text in expected_texts.items()
        ],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        pieces_df.select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        ).collect(),
        expected_pieces(expected_texts.items(), WORD_TOKENIZER, 2048),
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents(spark, [(1, "a b"), (2, "a b"), (3, "c")]), []
    )

    def failing_stage(spark, docs_df, data_dir):
        return docs_df.filter("assert_true(doc_id != 3, 'stopped here') is null")

    def resume(first_stage, second_stage, data_dir=corpus_dir):
        pipeline = [("first", first_stage), ("second", second_stage)]
        return stages.resume_stages(spark, pipeline, data_dir, str(tmp_path / "work"))

    with pytest.raises(Exception, match="stopped here"):
        resume(stages.drop_near_duplicates, failing_stage)
    resumed_rows = resume(failing_stage, stages.cut_repeated_passages).collect()
    assert sorted((row.doc_id, row.text) for row in resumed_rows) == [
        (1, "a b"),
        (3, "c"),
    ]
    assert_same_rows(resume(failing_stage, failing_stage).collect(), resumed_rows)

    other_corpus_dir = write_corpus(tmp_path / "work", documents(spark, []), [])
    with pytest.raises(ValueError, match="was made from"):
        resume(failing_stage, failing_stage, other_corpus_dir)


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents(spark, []), [])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "stage, kept",
    [(stages.drop_near_duplicates, [1, 3]), (stages.cut_repeated_passages, [1, 2, 3])],
)
def test_deduplication_stages_handle_null_and_empty_text(spark, stage, kept):
    texts = {1: None, 2: "", 3: "word"}
    result_df = stage(spark, documents(spark, texts.items()), "unused").select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [(doc_id, texts[doc_id]) for doc_id in kept]
