"""Entry points that run the batch jobs on a directory of input tables, using a scratch lake.

Each function sets up its input in the production layout (a master CSV, daily partitions or a
stored fact table), runs the job, and returns the job's output table or report.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, input_file_name

from orderline.analytics import dimensions
from orderline.analytics.sales import total_sales
from orderline.functions.dates import us_date
from orderline.operators import repairs
from orderline.operators.joins import join_lookup
from orderline.operators.staging import get_current_versions
from orderline.plans import backfill, daily, history, loads, maintenance, marts
from orderline.schedule import FIRST_DAY, Day, run_date
from orderline.schemas import LINE_COLUMNS, MASTER_COLUMNS, STAGED_LINES_SCHEMA
from orderline.sources.batches import batches_by_time
from orderline.sources.csv_files import read_master, write_csv
from orderline.sources.lake import Lake
from orderline.sources.partitioned import ensure_small_splits
from orderline.sources.tables import read_fact, read_table

DEFAULT_RUN_DATE = datetime.date(2015, 1, 4)
DEFAULT_RESTORE_TIME = datetime.datetime(2015, 8, 15)
DAYS_PER_PART = 280


def _read_master_csv(lake: Lake, data_dir: str) -> DataFrame:
    write_csv(read_table(lake.spark, data_dir, "master_lines"), lake.path("master"))
    return read_master(lake.spark, lake.path("master"))


def _create_lake_with_fact(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.fact.daily.create(ensure_small_splits(read_fact(spark, data_dir)))
    return lake


def ingest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the master CSV into raw daily partitions and read them back."""
    lake = Lake.scratch(spark)
    master = _read_master_csv(lake, data_dir)
    daily.quarantine(lake, master)
    return lake.raw.open(daily.ingest(lake, master)).lines(MASTER_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows that no scheduled run loads, with the quarantine reason."""
    master = read_table(spark, data_dir, "master_lines")
    return daily.quarantine(Lake.scratch(spark), master, FIRST_DAY)


def curate_partitions(
    spark: SparkSession, data_dir: str, run_ds: Day | None = None
) -> DataFrame:
    """Convert all raw daily partitions, or only ``run_ds``, to typed Parquet and read them back."""
    lake = Lake.scratch(spark)
    raw_lines = read_table(spark, data_dir, "raw_day_lines")
    lake.raw.replace(raw_lines.select(col("folder_dt").alias("dt"), *LINE_COLUMNS))
    daily.curate_days(lake, run_ds)
    return lake.curated.read()


def daily_run(
    spark: SparkSession, data_dir: str, run_ds: Day = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the pipeline end to end for one day and return the fact table."""
    day = run_date(run_ds)
    lake = Lake.scratch(spark)
    daily.run_day(lake, _read_master_csv(lake, data_dir), day)
    return lake.fact.read()


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = FIRST_DAY,
    last_day: Day | None = None,
) -> DataFrame:
    """Backfill the scheduled date range and return each day's outcome."""
    lake = Lake.scratch(spark)
    days = backfill.backfill(
        lake, _read_master_csv(lake, data_dir), first_day, last_day
    )
    return daily.report_day_outcomes(lake, days, first_day, last_day)


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill between load and checkpoint, resume it, and return the fact table."""
    lake = Lake.scratch(spark)
    master = _read_master_csv(lake, data_dir)
    for progress in backfill.iter_backfill_steps(
        lake, master, days_per_part=DAYS_PER_PART
    ):
        if progress.state == "loaded" and 2 * progress.part_no > progress.n_parts:
            break
    backfill.backfill(lake, master)
    return lake.fact.read()


def master_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four sales reports end to end from the master CSV and return their lines."""
    lake = Lake.scratch(spark)
    daily.promote_days(
        lake, daily.ingest(lake, _read_master_csv(lake, data_dir), FIRST_DAY)
    )
    return marts.publish_reports(lake)


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact partition of every staged day and return the fact table."""
    lake = _create_lake_with_fact(spark, data_dir)
    stage = lake.table("stage", STAGED_LINES_SCHEMA)
    stage.create(ensure_small_splits(read_table(spark, data_dir, "staged_lines")))
    loads.replace_staged_days(lake.fact.daily, stage.read())
    return lake.fact.read()


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged version as of each loader call and return the fact table."""
    lake = _create_lake_with_fact(spark, data_dir)
    staged, calls = (
        read_table(spark, data_dir, name) for name in ("staged_lines", "load_calls")
    )
    loads.replay_calls_as_appends(lake.fact.daily, staged, calls)
    return lake.fact.read()


def load_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loader call's response, loaded row count and resulting partition row count."""
    lake = _create_lake_with_fact(spark, data_dir)
    staged, calls = (
        read_table(spark, data_dir, name) for name in ("staged_lines", "load_calls")
    )
    return loads.process_load_calls(lake.fact.daily, staged, calls)


def load_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table loaded by column name from external stage files, minus aborted days."""
    lake = Lake.scratch(spark)
    loads.load_by_name(lake, read_table(spark, data_dir, "stage_files"))
    return lake.fact.read()


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged corrections by order and return the fact table."""
    lake = _create_lake_with_fact(spark, data_dir)
    loads.upsert_orders(lake.fact.daily, read_table(spark, data_dir, "staged_lines"))
    return lake.fact.read()


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    restore_time: datetime.datetime = DEFAULT_RESTORE_TIME,
) -> DataFrame:
    """Roll back staged loads later than ``restore_time`` and report each day before and after."""
    lake = _create_lake_with_fact(spark, data_dir)
    history.load_with_history(lake, read_table(spark, data_dir, "staged_lines"))
    return history.roll_back(lake, restore_time)


def date_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair corrupt date keys where possible and return the fact table."""
    lake = _create_lake_with_fact(spark, data_dir)
    maintenance.repair_values(lake.fact, repairs.date_keys())
    return lake.fact.read()


def double_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads of whole days and return the fact table."""
    lake = _create_lake_with_fact(spark, data_dir)
    maintenance.repair_double_loads(lake)
    return lake.fact.read()


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table built by several appends and report rows, sales and file counts per day.

    Lines are appended in ship date order, which fragments most partitions across several files.
    """
    table = Lake.scratch(spark).fact.daily
    for batch in batches_by_time(read_fact(spark, data_dir), "ship_date_key"):
        table.append(ensure_small_splits(batch))
    stats_before = maintenance.compact(table).select("dt", "files_before")
    stats_after = (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy("dt")
        .agg(
            count("*").alias("n_rows"),
            total_sales(),
            count_distinct("file").alias("files_after"),
        )
    )
    return join_lookup(stats_after, stats_before, ["dt"]).select(
        "dt", "n_rows", "total_sales", "files_before", "files_after"
    )


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with repaired postal codes and report the outcome for each code."""
    lines = read_fact(spark, data_dir)
    repaired = ensure_small_splits(lines).withColumns(repairs.postal_codes())
    Lake.scratch(spark).fact.daily.create(repaired)
    return repairs.build_postal_code_report(lines)


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged days into the stored daily summary and return it."""
    lake = Lake.scratch(spark)
    marts.build_daily_summary(lake, read_fact(spark, data_dir))
    marts.refresh_daily_summary(
        lake, get_current_versions(read_table(spark, data_dir, "staged_lines"))
    )
    return marts.daily_summary(lake).read().drop("year_no")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the master into the product dimension in batches and return the dimension."""
    lake = Lake.scratch(spark)
    master = read_table(spark, data_dir, "master_lines")
    for batch_id, batch in enumerate(
        batches_by_time(master, us_date("order_date"), n_batches=2)
    ):
        marts.merge_products(lake, batch, batch_id)
    return dimensions.products(marts.product_table(lake).read())
