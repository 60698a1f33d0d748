"""Skew-resistant running totals, lagged values, as-of joins and top-k per group.

A window partitioned by key sorts all of that key's rows in one task, which fails when one customer
or folder holds a third of the table. Instead, rows are range-partitioned into evenly sized sorted
blocks. Each block is scanned independently, and one row per boundary carries the state forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from orderline.session import parallelism
from orderline.workspace import materialize


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values per group of ``keys``, or globally if it is empty.

    ``totals`` maps output names to values summed through the current row, treating null as 0;
    summing ``lit(1)`` gives row numbers. ``previous`` maps output names to expressions whose last
    non-null value before the current row is returned. ``order_by`` should have no ties, since tied
    rows cannot be split across partitions.
    """
    totals, previous = totals or {}, previous or {}
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    n_blocks = parallelism(df.sparkSession)
    blocks = materialize(
        df.repartitionByRange(n_blocks, *keys, *order_by)
        .withColumn("_block", spark_partition_id())
        .repartitionById(n_blocks, "_block")
        .select(
            "*",
            lead(lit(False), 1, True).over(block_window).alias("_is_last"),
            *[
                F.sum(zeroifnull(v)).over(running_window).alias(name)
                for name, v in totals.items()
            ],
            *[
                last(v, True).over(running_window).alias(f"_last_{name}")
                for name, v in previous.items()
            ],
        )
        .withColumns(
            {name: lag(f"_last_{name}").over(block_window) for name in previous}
        )
    )

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_state = struct(
        *[F.sum(name).over(carry_window).alias(name) for name in totals],
        *[
            last(f"_last_{name}", True).over(carry_window).alias(name)
            for name in previous
        ],
    )
    segment_key = struct("_block", *keys)
    # Only a group spanning a boundary has preceding blocks, so this has at most one row per boundary.
    boundary_states = (
        blocks.filter("_is_last")
        .select(
            segment_key.alias("_segment"),
            carried_state.alias("_carried"),
            count("*").over(carry_window).alias("_n_earlier"),
        )
        .filter(col("_n_earlier") > 0)
    )
    state = col("_carried")
    return (
        blocks.withColumn("_segment", segment_key)
        .join(broadcast(boundary_states), "_segment", "left")
        .select(
            *df.columns,
            *[(col(name) + zeroifnull(state[name])).alias(name) for name in totals],
            *[coalesce(name, state[name]).alias(name) for name in previous],
        )
    )


def join_as_of(
    requests: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    request_order: tuple[str, str],
    version_order: Sequence[str],
) -> DataFrame:
    """Join each request to the latest version of its key at or before the request time.

    ``request_order`` names the request's time and ID columns. ``version_order`` names the version's
    time column, then any tie-breakers; the highest value wins. Unmatched requests get nulls.
    Both sides are unioned into one timeline to avoid joining each request to every version.
    """
    request_time, request_id = request_order
    version_time, *tie_breakers = version_order
    value_columns = [name for name in versions.columns if name not in keys]
    request_events = requests.withColumns(
        {"_time": col(request_time), "_is_request": lit(True)}
    )
    version_events = versions.select(
        *keys,
        col(version_time).alias("_time"),
        lit(False).alias("_is_request"),
        struct(*value_columns).alias("_version"),
    )
    order_by = [
        "_time",
        "_is_request",
        request_id,
        *[f"_version.{name}" for name in tie_breakers],
    ]
    timeline = request_events.unionByName(version_events, allowMissingColumns=True)
    return (
        with_running_columns(
            timeline, keys, order_by, previous={"_seen": col("_version")}
        )
        .filter("_is_request")
        .select(*requests.columns, "_seen.*")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_column``.

    Spark also applies this limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)
