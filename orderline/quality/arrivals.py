"""Late-arrival metrics for raw daily partitions, used to size the reprocessing window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, greatest, lit, to_date

from orderline.functions import amounts
from orderline.functions.dates import month_label, month_start
from orderline.operators.curation import with_folder_day
from orderline.schedule import run_deadline


def compute_arrival_completeness(raw_lines: DataFrame) -> DataFrame:
    """Count each month's lines by ``runs_missed``, the number of daily deadlines they missed.

    ``share_arrived`` is the cumulative share of the month's lines, ordered by ``runs_missed``.
    """
    latest_run_date = date_sub(to_date("arrived_at"), 1)
    missed_latest_run = (col("arrived_at") > run_deadline(latest_run_date)).cast("int")
    runs_missed = greatest(datediff(latest_run_date, "dt") + missed_latest_run, lit(0))
    month_window = Window.partitionBy("month")
    cumulative_lines = F.sum("n_lines").over(month_window.orderBy("runs_missed"))
    return (
        with_folder_day(raw_lines)
        .filter(col("dt").isNotNull())
        .withColumn("sales", amounts.parse_amount("sales"))
        .groupBy(month_start("dt").alias("month"), runs_missed.alias("runs_missed"))
        .agg(count("*").alias("n_lines"), amounts.total("sales").alias("total_sales"))
        .select(
            month_label("month").alias("ym"),
            "runs_missed",
            "n_lines",
            "total_sales",
            (cumulative_lines / F.sum("n_lines").over(month_window)).alias(
                "share_arrived"
            ),
        )
    )
