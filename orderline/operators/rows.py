"""Helpers for generating rows and columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from orderline.session import parallelism

COPIES_PER_CHUNK = 100_000


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters use them.

    Spark inlines a regular column's expression into every predicate that references it. It
    cannot inline the output of a generator.
    """
    values = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(values)))


def replicate_rows(
    df: DataFrame,
    n_copies: Column,
    index_column: str,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies from 1 in ``index_column``.

    Copies are generated in chunks that are repartitioned first to avoid skew. Otherwise a row
    with billions of copies would be expanded by a single task.
    """
    chunk_starts = when(
        n_copies > 0, sequence(lit(1).cast("long"), n_copies, lit(chunk_size))
    )
    chunk_end = least(col("_start") + (chunk_size - 1), n_copies)
    return (
        df.withColumn("_start", explode(chunk_starts))
        .repartition(parallelism(df.sparkSession), "_start", *df.columns)
        .select(*df.columns, explode(sequence("_start", chunk_end)).alias(index_column))
    )
