"""Summaries of staged data and reconciliation against the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from orderline.functions import amounts
from orderline.operators.joins import join_daily_table
from orderline.operators.staging import (
    get_current_versions,
    is_data_file,
    get_latest_version_times,
)
from orderline.schedule import among
from orderline.schemas import FACT_COLUMNS
from orderline.sources.partitioned import get_partition_values


def summarise_files(files: DataFrame) -> DataFrame:
    """Count files and bytes per daily partition, plus records if the listing includes them."""

    def sum_over_data_files(value: Column) -> Column:
        return zeroifnull(F.sum(when(is_data_file(), value)))

    record_count = [sum_over_data_files(array_size("records")).alias("n_records")]
    return files.groupBy("dt").agg(
        count("*").alias("n_files"),
        count_if(is_data_file()).alias("n_data_files"),
        count_if(col("size_bytes") == 0).alias("n_empty_files"),
        sum_over_data_files(col("size_bytes")).alias("data_bytes"),
        *(record_count if "records" in files.columns else []),
        F.max("modified_at").alias("last_modified"),
    )


def build_version_history(staged: DataFrame) -> DataFrame:
    """List every version of each staged day with its status: current, superseded or unfinished.

    Only the current version is ever reloaded, so the others show what a cleanup would reclaim.
    Unfinished files are reported separately from finished ones because the loader skips them.
    """
    versions = staged.groupBy(
        "dt", "staged_at", is_data_file().alias("is_finished")
    ).agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_rows"),
        amounts.total("sales").alias("total_sales"),
    )
    status = (
        when(~col("is_finished"), "unfinished")
        .when(col("staged_at") == col("newest"), "current")
        .otherwise("superseded")
    )
    latest_version_times = get_latest_version_times(staged).toDF("dt", "newest")
    return (
        join_daily_table(versions, latest_version_times, "left")
        .withColumn("status", status)
        .drop("is_finished", "newest")
    )


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare each staged day's latest version with the fact table as multisets of rows.

    Both sides are counted in one aggregation, so the comparison is null-safe and NaN-safe. The
    fact scan is filtered to the staged days, so its other partitions are pruned.
    """
    loaded = fact.filter(among(get_partition_values(staged.filter(is_data_file()))))
    combined = get_current_versions(staged).select(
        *FACT_COLUMNS, lit(True).alias("is_staged")
    )
    combined = combined.unionByName(
        loaded.select(*FACT_COLUMNS, lit(False).alias("is_staged"))
    )
    count_diff = col("in_stage") - col("in_fact")
    status = (
        when(col("n_fact") == 0, "not_loaded")
        .when(col("n_only_stage") + col("n_only_fact") == 0, "equal")
        .otherwise("differs")
    )
    return (
        combined.groupBy(*FACT_COLUMNS)
        .agg(
            count_if("is_staged").alias("in_stage"),
            count_if(~col("is_staged")).alias("in_fact"),
        )
        .groupBy("dt")
        .agg(
            F.sum("in_stage").alias("n_stage"),
            F.sum("in_fact").alias("n_fact"),
            F.sum(greatest(count_diff, lit(0))).alias("n_only_stage"),
            F.sum(greatest(-count_diff, lit(0))).alias("n_only_fact"),
        )
        .withColumn("status", status)
    )
