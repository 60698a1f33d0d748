"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack."""

from pyspark.sql import DataFrame, SparkSession

from orderline.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality_classifier", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output."""
    return stages.run_stages(spark, STAGES, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output so a new application can resume."""
    return stages.resume_stages(spark, STAGES, sf_dir, work_dir)
