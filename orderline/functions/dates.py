"""Strict date parsing and yyyyMMdd date keys.

Invalid input returns null regardless of the session's ANSI mode, parser policy or time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    dayofmonth,
    lit,
    replace,
    substring_index,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from orderline.functions.text import as_column, full_match

_YEAR = r"(?!0000)[0-9]{4}"
_US_DATE = rf"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"


def us_date(text: Column | str) -> Column:
    """Parse a date in strict M/D/YYYY format, with optional leading zeros."""
    text = as_column(text)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    ymd_text = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(full_match(text, _US_DATE), ymd_text.try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format."""
    text = as_column(text)
    return when(full_match(text, _ISO_DATE), text.try_cast("date"))


def line_date(text: Column | str) -> Column:
    """Parse a date from a raw file: M/D/YYYY from source feeds, or YYYY-MM-DD after ingestion."""
    return coalesce(iso_date(text), us_date(text))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def key_date(key: Column | str) -> Column:
    """Convert an eight-digit yyyyMMdd key to a date, or null if the key is invalid."""
    key = as_column(key)
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(key.between(1000_01_01, 9999_12_31), midnight.cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the start of its month, which is cheaper to group by than a string."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, the representation used by all tables."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
