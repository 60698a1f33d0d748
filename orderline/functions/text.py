"""Helper expressions for string columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    translate,
    when,
)

# All Unicode whitespace characters; the ideographic space has the highest code point.
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-ins allow."""
    return col(column) if isinstance(column, str) else column


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(as_column(text), lit(""))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def lower_name(name: Column) -> Column:
    """Lowercase a header or column name.

    Spark's ``lower`` spends seconds building Unicode tables on its first use in each executor.
    These names are nearly always ASCII, so an ASCII fast path avoids that cost.
    """
    is_ascii = length(name) == octet_length(name)
    ascii_lowered = translate(name, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, ascii_lowered).otherwise(lower(name))
