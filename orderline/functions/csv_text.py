"""Parse records, fields and headers from CSV text stored in a column.

Each upload is a single value holding a whole file with its own layout, so ``from_csv``, which
expects one record and a fixed schema, cannot parse it. Records end in LF or CRLF. A quote opens
a quoted field only at the start of the field, and is escaped inside it by doubling. The patterns
use possessive quantifiers, so matching takes linear time and constant stack for any field length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from orderline.functions.text import (
    as_column,
    lower_name,
    full_match,
    null_if_empty,
    strip,
)
from orderline.schemas import header_name

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?'
_LONE_CR = r"\r(?!\n)"


def _record_pattern(separator: str) -> str:
    at_field_start = rf"(?<![^{separator}\n])"
    return rf'(?:[^"\r\n]++|{at_field_start}{_QUOTED}|"|{_LONE_CR})++'


def _field_pattern(separator: str) -> str:
    return rf"(?:{_QUOTED})?+[^{separator}]*+"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF. Invalid bytes are preserved."""
    stripped = substr(line.cast("binary"), lit(1), octet_length(line) - 1).cast(
        "string"
    )
    return when(line.endswith("\r"), stripped).otherwise(line)


def utf8_text(body: Column | str) -> Column:
    """Decode a file's bytes as UTF-8 and strip the BOM; return null if they are not valid UTF-8."""
    return strip_bom(try_validate_utf8(as_column(body).cast("string")))


def first_line(text: Column | str) -> Column:
    """Return the first non-empty line, ignoring CSV quoting, or an empty string if there is none."""
    return regexp_extract(text, rf"(?:[^\r\n]++|{_LONE_CR})++", 0)


def split_records(text: Column | str, separator: str = ",") -> Column:
    """Split CSV text into records, including the header. Empty lines are skipped."""
    return regexp_extract_all(text, lit(_record_pattern(separator)), 0)


def first_record(text: Column | str, separator: str = ",") -> Column:
    """Return the raw header record, or an empty string if there are no records."""
    return regexp_extract(text, _record_pattern(separator), 0)


def has_unquoted_cr(record: Column) -> Column:
    """Check whether a record contains an unquoted CR, as happens with CR-only line endings."""
    return regexp_replace(record, _QUOTED, "").contains("\r")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a comma-separated record ends inside a quoted field."""
    complete_field = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,'
    return full_match(line, rf'(?:{complete_field})*+"{_QUOTED_CONTENT}')


def count_data_records(text: Column | str, separator: str = ",") -> Column:
    """Count the records after the header. Extracting an empty group avoids copying them."""
    matches = regexp_extract_all(text, lit(_record_pattern(separator) + "()"), 1)
    return greatest(array_size(matches) - 1, lit(0)).cast("long")


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, rf'\A"({_QUOTED_CONTENT})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def fields(record: Column | str, separator: str = ",") -> Column:
    """Split a record into unquoted fields, keeping empty fields, including trailing ones."""
    record = as_column(record)
    pattern = f"{separator}({_field_pattern(separator)})"
    raw_fields = regexp_extract_all(concat(lit(separator), record), lit(pattern), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, separator)
    )


def extract_field(record: Column | str, index: int, separator: str = ",") -> Column:
    """Extract the field at a zero-based index (empty if missing) without parsing later fields."""
    any_field = _field_pattern(separator)
    pattern = rf"\A(?:{any_field}{separator}){{{index}}}+({any_field})"
    return _unquote(regexp_extract(record, pattern, 1))


def header(text: Column | str, separator: str = ",") -> Column:
    """Return the trimmed, lowercased header names, or null if there are no records."""
    header_record = null_if_empty(first_record(text, separator))
    return transform(
        fields(header_record, separator), lambda name: strip(lower_name(name))
    )


def find_missing_columns(header_names: Column | str, columns: Iterable[str]) -> Column:
    """Return the sorted header names of the ``columns`` missing from ``header_names``."""
    return array_except(lit(sorted(map(header_name, columns))), header_names)
