"""Streaming sales aggregations.

There is no watermark, because lines must be counted however late they arrive. Each batch emits the
updated totals of the affected groups, and writing a total is idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from orderline.analytics.customers import rank_top_customers
from orderline.analytics.sales import TOP_N, ranking_order, total_sales
from orderline.functions.amounts import parse_amount
from orderline.functions.dates import line_date, month_label, month_start
from orderline.operators.ordered import top_k_per_group
from orderline.schedule import run_deadline
from orderline.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, struct_of
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionedTable, get_partition_values
from orderline.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch
from orderline.workspace import materialize

DAILY_TOTAL_SCHEMA = struct_of(
    order_dt=DATE, n_rows=LONG, n_late=LONG, total_sales=DOUBLE, year_no=INT
)
CUSTOMER_TOTAL_SCHEMA = struct_of(ym=TEXT, customer_id=TEXT, total_sales=DOUBLE)
LEADERBOARD_SCHEMA = struct_of(
    ym=TEXT, sales_rank=INT, customer_id=TEXT, total_sales=DOUBLE
)
CANDIDATE_SCHEMA = struct_of(CUSTOMER_TOTAL_SCHEMA, is_floor=BOOLEAN, place=INT)

N_CONTENDERS = 1000


def day_totals(lake: Lake) -> PartitionedTable:
    """Return the table of line counts, late line counts and sales per order date."""
    return lake.table("day_totals", DAILY_TOTAL_SCHEMA, "year_no")


def customer_board(lake: Lake) -> PartitionedTable:
    """Return the leaderboard table of each month's top customers."""
    return lake.table("customer_board", LEADERBOARD_SCHEMA, "ym")


def store_day_totals(lake: Lake, changed: DataFrame, batch_id: int) -> None:
    """Upsert the daily totals that a batch changed."""
    day_totals(lake).upsert(
        changed.withColumn("year_no", year("order_dt")), ["order_dt"]
    )


def keep_day_totals(
    lake: Lake, raw_lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Aggregate raw lines by order date, counting those that missed that day's run deadline as late."""
    totals_df = (
        raw_lines_df.withColumns(
            {"order_dt": line_date("order_date"), "sales": parse_amount("sales")}
        )
        .groupBy("order_dt")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("arrived_at") > run_deadline(col("order_dt"))).alias("n_late"),
            total_sales(),
        )
    )
    return start_foreach_batch(lake, "day_totals", totals_df, store_day_totals, trigger)


def customer_totals(lake: Lake) -> PartitionedTable:
    """Return the append-only changelog of monthly customer totals, tagged by batch ID."""
    return lake.table(
        "customer_totals", struct_of(CUSTOMER_TOTAL_SCHEMA, batch_id=LONG), "ym"
    )


def _select_top_candidates(entries: DataFrame) -> DataFrame:
    """Select each month's top entries down to a cutoff row that outranks all omitted customers.

    The cutoff (``is_floor``) is the best entry ever evicted, or the one already flagged in ``entries``.
    """
    sort_order = [*ranking_order("customer_id"), "is_floor"]
    ranked_df = top_k_per_group(entries, ["ym"], sort_order, N_CONTENDERS + 1, "place")
    cutoff_rank = F.min(when(col("is_floor"), col("place"))).over(
        Window.partitionBy("ym")
    )
    return (
        ranked_df.withColumn("floor", coalesce(cutoff_rank, lit(N_CONTENDERS + 1)))
        .filter("place <= floor")
        .selectExpr(*CUSTOMER_TOTAL_SCHEMA.names, "place = floor AS is_floor", "place")
    )


def publish_board(lake: Lake, changed: DataFrame, batch_id: int) -> None:
    """Log changed totals, rank them against each month's candidates and publish the leaderboard.

    Refunds can move any customer up the ranking. A month is fully recomputed from the changelog
    only if they leave fewer than ten candidates above its cutoff.
    """
    changelog = customer_totals(lake)
    candidate_table = lake.table("board_contenders", CANDIDATE_SCHEMA, "ym")
    changed = materialize(changed.withColumn("is_floor", lit(False)))
    months = changelog.append(
        changed.withColumn("batch_id", lit(batch_id).cast("long"))
    )

    def update_candidates(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            changed, ["ym", "customer_id", "is_floor"], "left_anti"
        )
        candidates_df = materialize(
            _select_top_candidates(unchanged_df.drop("place").unionByName(changed))
        )
        months_to_rebuild = get_partition_values(
            candidates_df.filter(col("is_floor") & (col("place") <= TOP_N)), "ym"
        )
        latest_total = max_by("total_sales", "batch_id").alias("total_sales")
        all_totals_df = (
            changelog.read(months_to_rebuild)
            .groupBy("ym", "customer_id")
            .agg(latest_total)
        )
        rebuilt_df = _select_top_candidates(
            all_totals_df.withColumn("is_floor", lit(False))
        )
        return candidates_df.filter(~col("ym").isin(months_to_rebuild)).union(
            rebuilt_df
        )

    candidate_table.rewrite(months, update_candidates)
    above_cutoff_df = candidate_table.read(months).filter("not is_floor")
    customer_board(lake).replace(
        rank_top_customers(above_cutoff_df, "ym"), rebalance=False
    )


def keep_customer_board(
    lake: Lake, fact_rows: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the leaderboard of each month's top ten customers as fact rows are loaded."""
    totals_df = (
        fact_rows.dropna(subset=["dt", "customer_id"])
        .groupBy(month_start("dt").alias("month"), "customer_id")
        .agg(total_sales())
        .select(month_label("month").alias("ym"), "customer_id", "total_sales")
    )
    return start_foreach_batch(
        lake, "customer_board", totals_df, publish_board, trigger
    )
