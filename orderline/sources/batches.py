"""Split historical data into batches for jobs that process their input incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from orderline.functions.text import as_column

N_BATCHES = 3


def batches_by_time(
    df: DataFrame, time_col: Column | str, n_batches: int = N_BATCHES
) -> list[DataFrame]:
    """Split all rows into two or more similarly sized batches by ascending time, nulls first."""
    time_col = as_column(time_col)
    data_type = df.select(time_col).schema[0].dataType
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.agg(
        percentile_approx(time_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    batches, remaining = [], df
    for bound_str in bounds or [None] * len(quantiles):
        upper_bound = lit(bound_str).cast(data_type)
        batches.append(remaining.filter(time_col.isNull() | (time_col <= upper_bound)))
        remaining = df.filter(time_col > upper_bound)
    return [*batches, remaining]
