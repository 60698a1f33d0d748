"""Helpers for tables with one row per day, whose size depends on date range, not data volume."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    sequence,
    transform,
    unix_date,
    when,
)

from orderline.schedule import Day, day_literal
from orderline.workspace import materialize


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none for an empty range."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return explode(
        transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
    )


def fill_calendar(
    daily: DataFrame, first_day: Day | None = None, last_day: Day | None = None
) -> DataFrame:
    """Left-join a date spine to a table with one row per ``dt``, filling missing days with nulls.

    The spine runs from ``first_day`` to ``last_day`` inclusive, defaulting to the table's minimum
    and maximum dates. Rows outside that range or with a null ``dt`` are dropped.
    """
    daily = materialize(daily)
    bounds = daily.agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    start = col("first") if first_day is None else day_literal(first_day)
    end = col("last") if last_day is None else day_literal(last_day)
    return bounds.select(explode_date_range(start, end).alias("dt")).join(
        daily, "dt", "left"
    )


def daily_window() -> WindowSpec:
    """Return an unpartitioned window for a table aggregated to one row per ``dt``.

    It runs in a single task, which is fine for 365 rows a year. For tables that grow with the
    number of order lines, use :func:`orderline.operators.ordered.with_running_columns`.
    """
    return Window.orderBy("dt")
