"""Lenient parsing of rejected files, allowing other encodings, separators and header spellings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    decode,
    inline,
    is_valid_utf8,
    lit,
    regexp_count,
    size,
    struct,
    transform,
    translate,
    when,
)

from orderline.functions import csv_text
from orderline.functions.text import full_match
from orderline.operators.uploads import bind_lines
from orderline.schemas import REQUIRED_COLUMNS

SEPARATORS = (",", ";")

# Matches valid UTF-16 bytes in either byte order: a BOM, then code units and surrogate pairs.
# Spark's decoder fails the job on malformed input, so the bytes are validated first.
_UTF16_BYTES_PATTERN = (
    r"(?s)\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
)


def _decode_body(body: Column) -> Column:
    """Decode a file body into a struct of ``encoding`` and ``text``.

    Latin-1 is the final fallback because it accepts any byte sequence.
    """

    def build_result(encoding: str, text: Column) -> Column:
        return struct(lit(encoding).alias("encoding"), text.alias("text"))

    latin1 = decode(body, "ISO-8859-1")
    return (
        when(
            is_valid_utf8(body.cast("string")),
            build_result("utf-8", csv_text.utf8_text(body)),
        )
        .when(
            full_match(latin1, _UTF16_BYTES_PATTERN),
            build_result("utf-16", decode(body, "UTF-16")),
        )
        .otherwise(build_result("latin-1", latin1))
    )


def _parse_layout(separator: str) -> Column:
    header = transform(
        csv_text.header("text", separator), lambda name: translate(name, "_", " ")
    )
    return struct(
        lit(separator).alias("separator"),
        header.alias("header"),
        csv_text.count_data_records("text", separator).alias("n_records"),
    )


def parse_drops_leniently(drops_df: DataFrame) -> DataFrame:
    """Parse each upload leniently and flag recoverable files as ``salvaged``."""
    first_line = csv_text.first_line("text")
    is_semicolon_separated = regexp_count(first_line, lit(";")) > regexp_count(
        first_line, lit(",")
    )
    layout = when(is_semicolon_separated, _parse_layout(";")).otherwise(
        _parse_layout(",")
    )
    has_required_columns = (
        size(csv_text.find_missing_columns("header", REQUIRED_COLUMNS)) == 0
    )
    return (
        drops_df.select(
            "drop_id", "object_key", inline(array(_decode_body(col("body"))))
        )
        .select("*", inline(array(layout)))
        .withColumn("salvaged", (col("n_records") > 0) & has_required_columns)
    )


def extract_salvaged_lines(parsed_drops_df: DataFrame) -> DataFrame:
    """Return the text lines salvaged by :func:`parse_drops_leniently`, with their source file."""
    salvaged_df = parsed_drops_df.filter("salvaged")
    source_columns = ["drop_id", "object_key"]
    dfs = [
        bind_lines(salvaged_df.filter(col("separator") == sep), source_columns, sep)
        for sep in SEPARATORS
    ]
    return reduce(DataFrame.unionByName, dfs)
