"""Version selection for a staging area that stores multiple versions of each day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderline.functions.dates import iso_date
from orderline.operators.joins import join_daily_table
from orderline.operators.ordered import join_as_of, top_k_per_group
from orderline.schemas import FACT_COLUMNS
from orderline.workspace import materialize


def is_data_file() -> Column:
    """Return whether ``file_name`` refers to a fully written data file."""
    return col("file_name").endswith(".parquet")


def get_latest_version_times(staged_df: DataFrame) -> DataFrame:
    """Return the ``staged_at`` of each day's latest complete version."""
    return (
        staged_df.filter(is_data_file())
        .groupBy("dt")
        .agg(F.max("staged_at").alias("staged_at"))
    )


def select_version_rows(
    staged_df: DataFrame, daily_versions_df: DataFrame
) -> DataFrame:
    """Select one version per day by ``dt`` and ``staged_at``, without shuffling staged rows."""
    return join_daily_table(
        staged_df.filter(is_data_file()),
        daily_versions_df,
        "left_semi",
        also=["staged_at"],
    )


def get_current_versions(staged_df: DataFrame) -> DataFrame:
    """Return the rows of each day's latest complete version."""
    return select_version_rows(staged_df, get_latest_version_times(staged_df))


def get_latest_order_lines(staged_df: DataFrame) -> DataFrame:
    """Return all lines of each staged order from the latest version that contains it."""
    lines_df = staged_df.filter(is_data_file() & col("order_id").isNotNull())
    latest_versions_df = materialize(
        lines_df.groupBy("order_id").agg(F.max("staged_at").alias("staged_at"))
    )
    return lines_df.join(
        latest_versions_df, ["order_id", "staged_at"], "left_semi"
    ).select(*FACT_COLUMNS)


def resolve_call_versions(calls_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the parsed ``dt`` and the staged version as of the call time to each loader call.

    ``dt`` is null for an invalid run date. ``staged_at`` and ``n_staged`` (the version's row
    count) are null if no version matches.
    """
    versions_df = (
        staged_df.filter(is_data_file())
        .groupBy("dt", "staged_at")
        .agg(count("*").alias("n_staged"))
    )
    parsed_calls_df = calls_df.withColumn("dt", iso_date("run_ds"))
    return join_as_of(
        parsed_calls_df, versions_df, ["dt"], ("called_at", "call_id"), ["staged_at"]
    )


def preview_rows(lines_df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of up to ``n_rows`` rows per day, numbered in ``row_no``."""
    sort_columns = [name for name in FACT_COLUMNS if name != "dt"]
    return top_k_per_group(lines_df, ["dt"], sort_columns, n_rows, "row_no").select(
        "row_no", *FACT_COLUMNS
    )
