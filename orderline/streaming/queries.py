"""Queries that replay input tables through the streaming jobs into a scratch lake.

Each function delivers its input in several batches, restarts the job from its checkpoint between
batches, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from orderline.plans import marts
from orderline.schemas import FACT_COLUMNS
from orderline.sources.batches import batches_by_time
from orderline.sources.lake import Lake
from orderline.sources.partitioned import ensure_small_splits
from orderline.sources.tables import read_fact, read_table
from orderline.streaming import lines, notices, sales, uploads
from orderline.streaming.runner import replay

_ARRIVAL_TIME_COLUMNS = {
    "raw_drops": "dropped_at",
    "drop_notices": "sent_at",
    "raw_day_lines": "arrived_at",
    "staged_lines": "staged_at",
    "fact_order_line": "dt",
}


def _history(spark: SparkSession, data_dir: str, table: str) -> list[DataFrame]:
    return batches_by_time(
        read_table(spark, data_dir, table), _ARRIVAL_TIME_COLUMNS[table]
    )


def stream_validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate drops as they arrive and return the final marker for each upload folder."""
    lake = Lake.scratch(spark)
    replay(lake, uploads.keep_markers, _history(spark, data_dir, "raw_drops"))
    n_drops = col("n_files").alias("n_drops")
    return lake.markers.read().select("folder", "drop_id", "ok", "message", n_drops)


def stream_notices_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads referenced by notices into the fact table and return the four sales reports."""
    lake = Lake.scratch(spark)
    drops_df = read_table(spark, data_dir, "raw_drops")
    lake.fact.daily.create(ensure_small_splits(read_fact(spark, data_dir)))
    marts.refresh_reports(lake)

    def follow_notices(lake: Lake, notices_df: DataFrame) -> list[StreamingQuery]:
        return uploads.start_reporting_stream(lake, notices_df, drops_df)

    replay(lake, follow_notices, _history(spark, data_dir, "drop_notices"))
    return marts.published_reports(lake).read()


def stream_curate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each raw line exactly once as it arrives and return the curated lines."""
    lake = Lake.scratch(spark)
    replay(lake, lines.keep_curating, _history(spark, data_dir, "raw_day_lines"))
    return lines.read_curated_lines(lake)


def stream_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged versions as they arrive and return the latest version of each day."""
    lake = Lake.scratch(spark)
    replay(lake, lines.keep_newest_versions, _history(spark, data_dir, "staged_lines"))
    return lines.loaded_versions(lake).read().select(*FACT_COLUMNS, "staged_at")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate raw lines into line counts, late counts and sales per order date."""
    lake = Lake.scratch(spark)
    replay(lake, sales.keep_day_totals, _history(spark, data_dir, "raw_day_lines"))
    return sales.day_totals(lake).read().drop("year_no")


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each month's top ten customers from fact rows."""
    lake = Lake.scratch(spark)
    replay(
        lake, sales.keep_customer_board, _history(spark, data_dir, "fact_order_line")
    )
    return sales.customer_board(lake).read()


def stream_notice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of file events, excluding redeliveries and malformed notices."""
    lake = Lake.scratch(spark)
    replay(lake, notices.keep_notice_log, _history(spark, data_dir, "drop_notices"))
    return notices.notice_log(lake).read().select(*notices.LOG_ENTRY_SCHEMA.names)


def stream_unannounced_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads for which no notice was sent within 30 minutes."""
    lake = Lake.scratch(spark)
    sources = [
        _history(spark, data_dir, table) for table in ("raw_drops", "drop_notices")
    ]
    replay(lake, notices.keep_alerts, *sources)
    return notices.alerts(lake).read().select(*notices.ALERT_SCHEMA.names)
