"""Column expressions and small literal DataFrames for operators that run entirely in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    inline,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once so that ``body`` can reuse it inside higher-order array functions."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    expanded = inline(array(struct_col))
    field_names = df.select(expanded).columns
    return df.select(
        *[quoted(name) for name in df.columns if name.lower() not in field_names],
        expanded,
    )


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Java splits fastest on a single character."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms."""
    return array_remove(split(lower(text), r"[^a-z\p{L}\p{M}\p{N}]"), "")


def is_in(value: Column, strings: Iterable[str]) -> Column:
    """Check whether ``value`` is in ``strings``. Spark uses a hash set for long lists."""
    return value.isin(list(strings))


def nested_literal(value: object, data_type: str) -> Column:
    """Build one literal from a nested list or mapping. Spark constant-folds it during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of model data from literals, without requiring Python workers."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal([*rows], f"array<struct<{schema}>>"))
    )
