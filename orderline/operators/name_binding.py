"""Map externally written stage files to fact columns by name and validate their values."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    stack,
    transform,
    when,
    zeroifnull,
)

from orderline.functions import layouts
from orderline.functions.amounts import parse_amount_strict
from orderline.functions.text import lower_name, full_match
from orderline.operators.staging import is_data_file
from orderline.schemas import FACT_COLUMNS

WHOLE_RECORD = "*"

# ``dt`` always comes from the partition folder; any value in the file is ignored.
_BOUND_COLUMNS = [name for name in FACT_COLUMNS if name != "dt"]


def _parse_integer(column: str) -> Column:
    return when(full_match(column, "[+-]?[0-9]++"), col(column).try_cast("int"))


def _get_typed_columns() -> dict[str, Column]:
    return {
        "order_date_key": _parse_integer("order_date_key"),
        "ship_date_key": _parse_integer("ship_date_key"),
        "sales": parse_amount_strict("sales"),
    }


def _extract_text_records(stage_files: DataFrame) -> DataFrame:
    """Explode data files into one row per record, mapping raw strings to fact column names."""
    names = transform(coalesce("column_names", array()), lower_name)
    files = stage_files.filter(is_data_file()).withColumn("names", names)
    layout = {
        "width": size("names"),
        "places": layouts.find_column_positions("names", _BOUND_COLUMNS),
    }
    records = files.withColumns(layout).select(
        "file_id", "dt", *layout, posexplode("records").alias("index", "fields")
    )
    return records.select(
        "file_id",
        "dt",
        (col("index") + 1).alias("record_no"),
        (zeroifnull(array_size("fields")) == col("width")).alias("fits"),
        *layouts.select_by_position("fields", "places", _BOUND_COLUMNS),
    )


def find_load_errors(stage_files: DataFrame) -> DataFrame:
    """Return one error per record with the wrong field count and per value that fails to parse."""
    has_valid_length = col("fits")
    checks = [(lit(WHOLE_RECORD), lit(None), ~has_valid_length)] + [
        (
            lit(name),
            col(name),
            has_valid_length & col(name).isNotNull() & parsed.isNull(),
        )
        for name, parsed in _get_typed_columns().items()
    ]
    stacked_checks = stack(lit(len(checks)), *chain.from_iterable(checks))
    return (
        _extract_text_records(stage_files)
        .select("*", stacked_checks.alias("column_name", "raw_value", "is_breach"))
        .filter("is_breach")
        .select("file_id", "record_no", "column_name", "dt", "raw_value")
    )


def fact_rows(stage_files: DataFrame) -> DataFrame:
    """Convert records to fact rows. Intended for days that pass :func:`find_load_errors`."""
    return (
        _extract_text_records(stage_files)
        .withColumns(_get_typed_columns())
        .select(*FACT_COLUMNS)
    )
