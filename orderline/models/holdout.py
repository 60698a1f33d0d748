"""Time-based holdout: models train on rows up to a cutoff and are compared with later actuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date


def get_cutoff_date(df: DataFrame, date_col: str, holdout_days: int) -> Column:
    """Return the last training date as a constant column, or null if ``df`` has no dates."""
    max_epoch_day = df.agg(unix_date(F.max(date_col))).first()[0]
    return date_from_unix_date(lit(max_epoch_day).cast("int") - holdout_days)
