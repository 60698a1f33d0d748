"""Split master rows into raw daily rows. Each row gets either a date or a quarantine reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderline.functions.dates import us_date
from orderline.functions.text import null_if_empty
from orderline.schedule import Day, day_literal, in_date_range


def slice_days(
    master: DataFrame, first_day: Day | None = None, last_day: Day | None = None
) -> DataFrame:
    """Filter master rows to an order date range. Either bound may be omitted.

    Adds ``dt`` and reformats the dates as YYYY-MM-DD. The ship date column is optional.
    """
    date_columns = [
        name for name in ("order_date", "ship_date") if name in master.columns
    ]
    lines = master.withColumns(
        {
            "dt": us_date("order_date"),
            **{name: us_date(name).cast("string") for name in date_columns},
        }
    )
    return lines.filter(in_date_range(first_day, last_day))


def quarantined_rows(master: DataFrame, first_day: Day | None = None) -> DataFrame:
    """Return master rows whose order date is missing, invalid or before ``first_day``.

    Rows are unchanged apart from an added ``reason`` column.
    """
    order_date = us_date("order_date")
    reason = when(null_if_empty("order_date").isNull(), "missing_order_date").when(
        order_date.isNull(), "bad_order_date"
    )
    if first_day is not None:
        reason = reason.when(order_date < day_literal(first_day), "before_start")
    return master.select(reason.alias("reason"), "*").filter(col("reason").isNotNull())
