"""Repairs for postal codes and date keys corrupted during loading.

A repair maps column names to replacement expressions. Repairs are idempotent and leave
unrecoverable values unchanged, so no data is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lpad,
    substring_index,
    trim,
    when,
    year,
)

from orderline.functions.dates import date_key, key_date, month_label, month_start
from orderline.functions.text import full_match, null_if_empty

Repair = dict[str, Column]

# Added to a yyMMdd key to convert it to yyyyMMdd.
_CENTURY_OFFSET = 2000_00_00


def repair_postal_code(postal_code: Column | str) -> Column:
    """Restore a postal code parsed as a number to five digits. Return null if unrecoverable."""
    postal_code = trim(postal_code)
    digits = substring_index(postal_code, ".", 1)
    return when(
        full_match(postal_code, r"[0-9]{1,5}(?:\.0)?"), lpad(digits, 5, "0")
    ).when(full_match(postal_code, "[0-9]{5}-[0-9]{4}"), postal_code)


def postal_codes() -> Repair:
    """Return a repair for postal codes with missing leading zeros or a ``.0`` suffix."""
    return {"postal_code": coalesce(repair_postal_code("postal_code"), "postal_code")}


def build_postal_code_report(lines_df: DataFrame) -> DataFrame:
    """Return each distinct postal code with its repaired value, status and row count."""
    status = (
        when(null_if_empty(trim("postal_code")).isNull(), "missing")
        .when(col("repaired").isNull(), "invalid")
        .when(col("repaired") == col("postal_code"), "kept")
        .otherwise("repaired")
    )
    return (
        lines_df.groupBy("postal_code")
        .agg(count("*").alias("n_rows"))
        .withColumn("repaired", repair_postal_code("postal_code"))
        .select("postal_code", "repaired", status.alias("status"), "n_rows")
    )


def _normalize_date_key(column_name: str) -> Column:
    """Add the century to a date key if missing. Return null if the key is not a valid date."""
    key = col(column_name)
    full_key = when(key.between(10_01_01, 99_12_31), key + _CENTURY_OFFSET).otherwise(
        key
    )
    return when(key_date(full_key).isNotNull(), full_key)


def date_keys() -> Repair:
    """Return a repair that expands two-digit years in date keys.

    A missing or invalid order date falls back to the load date.
    """
    load_date_key = when(year("dt").between(1000, 9999), date_key("dt"))
    return {
        "order_date_key": coalesce(
            _normalize_date_key("order_date_key"), load_date_key, "order_date_key"
        ),
        "ship_date_key": coalesce(
            _normalize_date_key("ship_date_key"), "ship_date_key"
        ),
    }


def build_date_key_report(lines_df: DataFrame) -> DataFrame:
    """Count rows by month, key column and outcome of the :func:`date_keys` repair."""
    key = col("key")
    can_use_load_date = (col("column_name") == "order_date_key") & col(
        "month"
    ).isNotNull()
    outcome = (
        when(key_date(key).isNotNull(), "kept")
        .when(_normalize_date_key("key").isNotNull(), "century_added")
        .when(can_use_load_date, "from_load_day")
        .when(key.isNull(), "missing")
        .otherwise("invalid")
    )
    return (
        lines_df.withColumn("month", month_start("dt"))
        .unpivot("month", ["order_date_key", "ship_date_key"], "column_name", "key")
        .groupBy("month", "column_name", "key")
        .count()
        .groupBy(
            month_label("month").alias("ym"), "column_name", outcome.alias("outcome")
        )
        .agg(F.sum("count").alias("n_rows"))
    )
