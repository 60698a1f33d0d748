"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes rows are small.

    Larger tables are shuffled. Materialize ``df`` first, since counting triggers an extra scan.
    """
    return broadcast(df) if df.count() <= max_rows else df


def join_daily_table(
    df: DataFrame, daily: DataFrame, how: str = "inner", also: Sequence[str] = ()
) -> DataFrame:
    """Broadcast-join a table with at most one small row per day on ``dt`` and the ``also`` columns.

    Its size is bounded by the date range regardless of data volume: a century is 36,525 rows.
    Broadcasting it avoids shuffling all rows of a high-volume day into one partition.
    """
    return df.join(broadcast(daily), ["dt", *also], how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a ``lookup`` table of any size with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which a table just aggregated on the join keys does not. The null-safe condition
    forces that shuffle.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
