"""Fact table maintenance jobs. Each job rewrites only the affected partitions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, input_file_name

from orderline.operators.joins import join_daily_table
from orderline.operators.repairs import Repair
from orderline.operators.rows import replicate_rows
from orderline.quality.fact import (
    find_duplicate_load_candidates,
    infer_load_counts,
    count_row_occurrences,
)
from orderline.session import small_tasks
from orderline.sources.fact_table import FactTable
from orderline.sources.lake import Lake
from orderline.sources.partitioned import (
    SMALL_FILE_ROWS,
    Partition,
    PartitionedTable,
    get_partition_values,
)
from orderline.workspace import materialize


def repair_double_loads(lake: Lake) -> DataFrame:
    """Deduplicate days that were loaded more than once, preserving legitimate duplicate lines.

    Returns the number of rows removed per day, which is also appended to ``load_repairs``.
    """
    fact_table = lake.fact.daily
    fact_table.recover()
    candidates_df = fact_table.read(
        get_partition_values(find_duplicate_load_candidates(fact_table.read()))
    )
    duplicate_loads_df = infer_load_counts(candidates_df).filter(col("load_count") > 1)
    expected_sizes = dict(
        duplicate_loads_df.selectExpr("string(dt)", "n_rows - surplus_rows").collect()
    )

    def deduplicate_loads(existing_df: DataFrame) -> DataFrame:
        occurrences_df = join_daily_table(
            count_row_occurrences(existing_df),
            duplicate_loads_df.select("dt", "load_count"),
        )
        return replicate_rows(
            occurrences_df, F.expr("occurrences div load_count"), "copy"
        )

    with small_tasks(lake.spark, sum(expected_sizes.values())):
        fact_table.rewrite(
            list(expected_sizes), deduplicate_loads, expected_sizes=expected_sizes
        )
    removed_counts_df = duplicate_loads_df.select(
        "dt", "load_count", col("surplus_rows").alias("rows_removed")
    )
    removed_counts_df.write.mode("append").parquet(lake.path("load_repairs"))
    return removed_counts_df


def repair_values(fact_table: FactTable, repair: Repair) -> list[Partition]:
    """Apply a repair to all stored rows, and return the days that changed."""
    needs_repair = reduce(
        or_, [~expr.eqNullSafe(col(name)) for name, expr in repair.items()]
    )
    changed_days = set()
    for table in fact_table.parts():
        table.recover()
        days = get_partition_values(table.read().filter(needs_repair))
        table.rewrite(days, lambda existing_df: existing_df.withColumns(repair))
        changed_days.update(days)
    return sorted(changed_days, key=str)


def compact(
    table: PartitionedTable, partitions: Sequence[Partition] | None = None
) -> DataFrame:
    """Compact partitions that have more files than their row count requires.

    Files are replaced only after a copy of their rows has been saved and counted. Returns each
    partition's ``n_rows``, its ``files_before``, and whether it was ``compacted``.
    """
    table.recover()
    partition_stats_df = materialize(
        table.read(partitions)
        .groupBy(table.column, input_file_name())
        .count()
        .groupBy(table.column)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("files_before"))
        .withColumn(
            "compacted", col("files_before") > ceil(col("n_rows") / SMALL_FILE_ROWS)
        )
    )
    fragmented_df = partition_stats_df.filter("compacted").select(
        col(table.column).cast("string"), "n_rows"
    )
    expected_sizes = dict(fragmented_df.collect())
    table.rewrite(
        list(expected_sizes),
        lambda existing_df: existing_df,
        expected_sizes=expected_sizes,
    )
    return partition_stats_df
