"""Order and shipping reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    posexplode,
    when,
)

from orderline.analytics.sales import total_sales
from orderline.functions import amounts
from orderline.functions.dates import key_date, month_label
from orderline.operators.calendar import daily_window, explode_date_range
from orderline.operators.rows import with_columns_evaluated_once
from orderline.workspace import materialize


def summarise_orders(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order, flagging conflicting customers or order dates.

    Lines are pre-aggregated by order and product, so even a very large order is split across tasks.
    """

    def has_multiple_values(name: str) -> Column:
        return ~F.min(name).eqNullSafe(F.max(name))

    return (
        fact.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("dt").alias("first_dt"),
            when(~has_multiple_values("customer_id"), F.min("customer_id")).alias(
                "customer_id"
            ),
            count("*").alias("n_lines"),
            count_distinct("product_id").alias("n_products"),
            total_sales(),
            (
                has_multiple_values("customer_id")
                | has_multiple_values("order_date_key")
            ).alias("has_conflict"),
            count_if(col("ship_date_key").isNull()).alias("n_unshipped"),
        )
    )


def with_order_and_ship_dates(lines: DataFrame) -> DataFrame:
    """Parse date keys into ``ordered`` and ``shipped``, dropping rows with no valid order date."""
    date_columns = {
        "ordered": key_date("order_date_key"),
        "shipped": key_date("ship_date_key"),
    }
    return with_columns_evaluated_once(lines, date_columns).filter(
        col("ordered").isNotNull()
    )


def aggregate_shipments(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate line counts and sales by ``keys`` and both date keys to reduce date parsing."""
    return with_order_and_ship_dates(
        fact.groupBy(*keys, "order_date_key", "ship_date_key").agg(
            count("*").alias("n_lines"), amounts.subtotal("sales").alias("sales")
        )
    )


def compute_ship_lags(fact: DataFrame) -> DataFrame:
    """Compute days from order to shipment by ship mode and month, with exact percentiles.

    Percentiles come from a histogram of whole days, which avoids sorting each group's lines.
    """
    lag = col("lag")
    window = Window.partitionBy("ship_mode", "ym")
    shipped_lines = when(lag >= 0, col("n_lines"))

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_lines")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("n_up_to") * 100 >= col("n_all") * percent, lag))

    return (
        aggregate_shipments(fact, "ship_mode")
        .groupBy(
            "ship_mode",
            month_label("ordered").alias("ym"),
            datediff("shipped", "ordered").alias("lag"),
        )
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("n_up_to", F.sum(shipped_lines).over(window.orderBy("lag")))
        .withColumn("n_all", F.sum(shipped_lines).over(window))
        .groupBy("ship_mode", "ym")
        .agg(
            count_lines_if(lag >= 0).alias("n_shipped"),
            count_lines_if(lag < 0).alias("n_negative"),
            count_lines_if(lag.isNull()).alias("n_unknown"),
            (F.sum(shipped_lines * lag) / F.sum(shipped_lines)).alias("mean_days"),
            percentile(50).alias("p50_days"),
            percentile(95).alias("p95_days"),
        )
    )


def compute_daily_backlog(fact: DataFrame) -> DataFrame:
    """Compute the line count and sales ordered but not yet shipped at the end of each day.

    The backlog is a running sum of deltas: positive on a line's order date and negative on its
    ship date. This avoids a range join between lines and the days they were open.
    """
    is_valid = col("ship_date_key").isNull() | (col("shipped") >= col("ordered"))
    sign = 1 - 2 * col("is_shipment")
    deltas = materialize(
        aggregate_shipments(fact)
        .filter(is_valid)
        .select("*", posexplode(array("ordered", "shipped")).alias("is_shipment", "dt"))
        .groupBy("dt")
        .agg(
            F.sum(sign * col("n_lines")).alias("n_lines"),
            amounts.subtotal(sign * col("sales")).alias("sales"),
            bool_or(sign > 0).alias("has_orders"),
        )
    )
    date_range = deltas.filter("has_orders").agg(
        F.min("dt").alias("first"), F.max("dt").alias("last")
    )
    calendar = date_range.select(
        explode_date_range(col("first"), col("last")).alias("dt")
    )
    daily_deltas = calendar.join(deltas, "dt", "left").fillna(
        {"n_lines": 0, "sales": 0.0}
    )
    return daily_deltas.select(
        col("dt").alias("as_of"),
        F.sum("n_lines").over(daily_window()).alias("n_open"),
        amounts.total_over("sales", daily_window()).alias("open_sales"),
    )
