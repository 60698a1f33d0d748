"""Data marts for dashboards: published reports, the daily summary and the product dimension."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc_nulls_last,
    flatten,
    grouping,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    year,
)

from orderline.analytics import dimensions, sales
from orderline.functions import amounts
from orderline.functions.dates import month_label, month_start
from orderline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FACT_SCHEMA,
    INT,
    LONG,
    TEXT,
    struct_of,
)
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionedTable, get_partition_values
from orderline.workspace import materialize

REPORT_LINE_SCHEMA = struct_of(report=TEXT, line_no=INT, label=TEXT, total_sales=DOUBLE)
DAILY_SUMMARY_SCHEMA = struct_of(
    dt=DATE, n_rows=LONG, total_sales=DOUBLE, refreshed=BOOLEAN, year_no=INT
)
SUBTOTAL_SCHEMA = struct_of(grouped_by=TEXT, label=TEXT, sales=DOUBLE, ym=TEXT)
PRODUCT_SHARDS = 16

_GROUPING_COLUMNS = ["dt", "state", "customer_id"]
_FILES = "files"


def _publish(lake: Lake, get_sales: Callable[[str], DataFrame]) -> DataFrame:
    """Write the four reports. ``get_sales`` returns the sales data for a grouping column."""
    reports = {
        "daily": sales.sales_by_day(get_sales("dt")),
        "monthly": sales.sales_by_month(get_sales("dt")),
        "top_states": sales.top_by_sales(get_sales("state"), "state"),
        "top_customers": sales.top_by_sales(get_sales("customer_id"), "customer_id"),
    }
    report_dfs = [
        report_df.toDF("label", "total_sales").withColumns(
            {"report": lit(name), "label": col("label").cast("string")}
        )
        for name, report_df in reports.items()
    ]
    # Window partitions stay small: a report has ten rows, or at most one per calendar day.
    sort_key = when(col("report").startswith("top_"), col("total_sales"))
    report_window = Window.partitionBy("report").orderBy(
        desc_nulls_last(sort_key), asc_nulls_last("label")
    )
    published_reports(lake).create(
        reduce(DataFrame.unionByName, report_dfs).withColumn(
            "line_no", row_number().over(report_window)
        )
    )
    return published_reports(lake).read()


def published_reports(lake: Lake) -> PartitionedTable:
    """Return the table holding the four sales reports, partitioned by report."""
    return lake.table("reports", REPORT_LINE_SCHEMA, "report")


def publish_reports(lake: Lake) -> DataFrame:
    """Publish the four sales reports from the full fact table, and return all their rows."""
    fact_df = lake.fact.read()
    return _publish(lake, lambda _: fact_df)


def _subtotal_partition_key(date_column: str) -> Column:
    """Build the subtotal partition key from the month and row source (daily or uploaded)."""
    month = coalesce(month_label(date_column), lit("undated"))
    return concat_ws("-", month, when(col("is_upload"), "uploads")).alias("ym")


def _compute_subtotals(lines_df: DataFrame) -> DataFrame:
    """Compute each partition's unrounded sales by day, by state and by customer in one pass.

    Dates are cast to strings after aggregation because the cast costs more per row than the sum.
    """
    partition_columns = ["month", "is_upload"]
    grouped_by = coalesce(
        *[when(grouping(name) == 0, name) for name in _GROUPING_COLUMNS]
    )
    label = coalesce(*[col(name).cast("string") for name in _GROUPING_COLUMNS])
    return (
        lines_df.withColumn("month", month_start("dt"))
        .groupingSets(
            [[*partition_columns, name] for name in _GROUPING_COLUMNS],
            *partition_columns,
            *_GROUPING_COLUMNS
        )
        .agg(grouped_by.alias("grouped_by"), amounts.subtotal("sales").alias("sales"))
        .select(
            _subtotal_partition_key("month"),
            "grouped_by",
            label.alias("label"),
            "sales",
        )
    )


def _read_partition_lines(lake: Lake, partitions: Sequence[Row]) -> DataFrame:
    """Read the fact rows for the given subtotal partitions, with an ``is_upload`` flag."""
    dfs = []
    for is_upload, read in ((False, lake.fact.daily.read), (True, lake.fact.uploaded)):
        days = [
            day
            for partition in partitions
            if partition.is_upload == is_upload
            for day in partition.days
        ]
        dfs.append(
            read(days).select(
                "sales", *_GROUPING_COLUMNS, lit(is_upload).alias("is_upload")
            )
        )
    return reduce(DataFrame.union, dfs)


def refresh_reports(lake: Lake) -> DataFrame:
    """Refresh the output of :func:`publish_reports`, reading only months whose files changed.

    Each month's subtotals are stored with a hash of their source file paths, so changes are
    detected without notification from the jobs that made them. A month's uploaded rows have
    their own subtotal partition, so new uploads do not trigger a rescan of the daily rows.
    """
    table = lake.table("report_subtotals", SUBTOTAL_SCHEMA, "ym")
    table.recover()
    files_df = lake.fact.files().withColumn("is_upload", col("origin") != "daily")
    version = bit_xor(xxhash64("path")).cast("string").alias("label")
    days = flatten(collect_set(array(col("dt").cast("string")))).alias("days")
    current_versions_df = files_df.groupBy(
        _subtotal_partition_key("dt"), "is_upload"
    ).agg(version, days)
    stored_versions_df = table.read().filter(col("grouped_by") == _FILES)
    stale_partitions_df = materialize(
        current_versions_df.join(stored_versions_df, ["ym", "label"], "left_anti")
    )
    lines_df = _read_partition_lines(lake, stale_partitions_df.collect())
    new_versions_df = stale_partitions_df.select("ym", "label").withColumn(
        "grouped_by", lit(_FILES)
    )
    table.replace(
        _compute_subtotals(lines_df).unionByName(
            new_versions_df, allowMissingColumns=True
        )
    )
    subtotals_df = table.read(get_partition_values(current_versions_df, "ym"))

    def get_sales(column: str) -> DataFrame:
        label = col("label").cast(FACT_SCHEMA[column].dataType).alias(column)
        return subtotals_df.filter(col("grouped_by") == column).select(label, "sales")

    return _publish(lake, get_sales)


def daily_summary(lake: Lake) -> PartitionedTable:
    """Return the table of daily row counts and sales.

    ``refreshed`` marks days reloaded since the summary was built.
    """
    return lake.table("daily_summary", DAILY_SUMMARY_SCHEMA, "year_no")


def _summarise_by_day(lines_df: DataFrame, refreshed: bool) -> DataFrame:
    return (
        lines_df.groupBy("dt")
        .agg(count("*").alias("n_rows"), amounts.total("sales").alias("total_sales"))
        .withColumns({"refreshed": lit(refreshed), "year_no": year("dt")})
    )


def build_daily_summary(lake: Lake, fact_df: DataFrame) -> None:
    """Build the daily summary from the full fact table."""
    daily_summary(lake).create(_summarise_by_day(fact_df, refreshed=False))


def refresh_daily_summary(lake: Lake, reloaded_df: DataFrame) -> None:
    """Upsert the summary for the days in ``reloaded_df`` without reading any other fact rows."""
    daily_summary(lake).upsert(_summarise_by_day(reloaded_df, refreshed=True), ["dt"])


def product_table(lake: Lake) -> PartitionedTable:
    """Return the product table, with one row per product and sharded by product ID.

    Each shard records the last batch merged into it.
    """
    schema = struct_of(dimensions.PRODUCT_STATE, batch_no=LONG, shard=INT)
    return lake.table("products", schema, "shard")


def merge_products(lake: Lake, master_batch_df: DataFrame, batch_no: int) -> None:
    """Merge a batch of master rows into the product table. Batch numbers must increase.

    Shards that already include this batch are skipped, so retries do not double-count lines.
    """
    table = product_table(lake)
    table.recover()
    metadata_columns = {
        "shard": pmod(F.hash("product_id"), lit(PRODUCT_SHARDS)),
        "batch_no": lit(batch_no).cast("long"),
    }
    merged_shards_df = (
        table.read().filter(col("batch_no") >= batch_no).select("shard").distinct()
    )
    product_states_df = dimensions.build_product_states(master_batch_df).withColumns(
        metadata_columns
    )
    updates_df = materialize(
        product_states_df.join(merged_shards_df, "shard", "left_anti")
    )
    table.rewrite(
        get_partition_values(updates_df, "shard"),
        lambda existing_df: dimensions.merge_product_states(
            existing_df.unionByName(updates_df)
        ).withColumns(metadata_columns),
    )
