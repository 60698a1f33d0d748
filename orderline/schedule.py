"""The daily schedule: start date, wait timeout, run date validation and date filters."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, lit

FIRST_DAY = datetime.date(2015, 1, 2)
WAIT_TIMEOUT = datetime.timedelta(minutes=30)

Day = datetime.date | str


class InvalidRunDateError(ValueError):
    """Raised when a run date is not a valid date in strict YYYY-MM-DD format."""


def run_date(value: Day) -> datetime.date:
    """Parse and validate a run date. Paths and filters are only built from the returned date."""
    text = str(value)
    try:
        day = datetime.date.fromisoformat(text)
    except ValueError:
        day = None
    if day is None or day.isoformat() != text:
        raise InvalidRunDateError(f"Not a date written YYYY-MM-DD: {value!r}")
    return day


def day_literal(value: Day) -> Column:
    """Return a validated run date as a date literal."""
    return lit(run_date(value).isoformat()).cast("date")


def in_date_range(first_day: Day | None, last_day: Day | None) -> Column:
    """Build a predicate for ``dt`` in an inclusive range. Either end may be unbounded."""
    day = col("dt")
    predicate = day.isNotNull() if first_day is None else day >= day_literal(first_day)
    return predicate if last_day is None else predicate & (day <= day_literal(last_day))


def among(days: Iterable[Day]) -> Column:
    """Build a predicate for ``dt`` in ``days`` that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{run_date(day)}'" for day in days)
    return expr(f"dt IN ({date_literals})") if date_literals else lit(False)


def get_months(days: Iterable[Day]) -> list[str]:
    """Return the sorted, distinct months of ``days`` in YYYY-MM format."""
    return sorted({run_date(day).isoformat().rpartition("-")[0] for day in days})


def run_deadline(day: Column) -> Column:
    """Return the data arrival cutoff of the run for ``day``, which starts at the next midnight."""
    return date_add(day, 1).cast("timestamp_ntz") + lit(WAIT_TIMEOUT)
