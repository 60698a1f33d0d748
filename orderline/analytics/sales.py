"""Sales reports by time period and geography."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    get,
    grouping_id,
    lit,
    month,
    try_divide,
    when,
    year,
)

from orderline.functions import amounts
from orderline.functions.dates import month_label, month_start
from orderline.functions.text import null_if_empty
from orderline.operators.calendar import daily_window, fill_calendar

TOP_N = 10
MOVING_AVERAGE_DAYS = (7, 28)


def total_sales() -> Column:
    """Return an aggregate expression that sums finite ``sales`` values, rounded to cents."""
    return amounts.total("sales").alias("total_sales")


def ranking_order(key: str) -> list[Column]:
    """Return the sort order for rankings: sales descending, then ``key``, nulls last in both."""
    return [desc_nulls_last("total_sales"), asc_nulls_last(key)]


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Return total sales for each day in the data, ordered by date."""
    return fact.groupBy("dt").agg(total_sales()).orderBy(asc_nulls_last("dt"))


def _aggregate_monthly_sales(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    monthly = fact.groupBy(*keys, month_start("dt").alias("month")).agg(total_sales())
    return monthly.withColumn("ym", month_label("month"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Return total sales for each month in the data, ordered by month."""
    return (
        _aggregate_monthly_sales(fact)
        .select("ym", "total_sales")
        .orderBy(asc_nulls_last("ym"))
    )


def top_by_sales(fact: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` values of ``key`` by sales, without a full sort."""
    return fact.groupBy(key).agg(total_sales()).orderBy(*ranking_order(key)).limit(n)


def year_over_year(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute monthly year-over-year sales growth. Missing months do not shift the comparison."""
    prev_year_window = (
        Window.partitionBy(*keys, month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    current_sales = col("total_sales")
    prev_sales = col("prev_year_sales")
    growth = try_divide(100 * (current_sales - prev_sales), prev_sales)
    return (
        _aggregate_monthly_sales(fact.filter(col("dt").isNotNull()), keys)
        .withColumn("prev_year_sales", F.max("total_sales").over(prev_year_window))
        .select(*keys, "ym", current_sales, prev_sales, growth.alias("yoy_pct"))
    )


def state_year_over_year(fact: DataFrame) -> DataFrame:
    """Compute :func:`year_over_year` by state, with each state's monthly sales rank."""
    rank = F.rank().over(
        Window.partitionBy("ym").orderBy(desc_nulls_last("total_sales"))
    )
    return year_over_year(fact, ["state"]).select(
        "state",
        "ym",
        "total_sales",
        when(col("total_sales").isNotNull(), rank).alias("sales_rank"),
        "prev_year_sales",
        "yoy_pct",
    )


def sales_trend(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with moving averages and the year-to-date total."""

    def moving_average(n_days: int) -> Column:
        window = daily_window().rowsBetween(1 - n_days, 0)
        is_full_window = count("*").over(window) == n_days
        return when(is_full_window, avg("total_sales").over(window)).alias(
            f"avg_{n_days}d"
        )

    ytd_window = Window.partitionBy(year("dt")).orderBy("dt")
    return (
        fill_calendar(fact.groupBy("dt").agg(amounts.subtotal("sales").alias("sales")))
        .fillna({"sales": 0.0})
        .withColumn("total_sales", amounts.rounded("sales"))
        .select(
            "dt",
            "total_sales",
            *map(moving_average, MOVING_AVERAGE_DAYS),
            amounts.total_over("sales", ytd_window).alias("ytd_sales"),
        )
    )


def refunds_by_month(fact: DataFrame) -> DataFrame:
    """Split each month's net sales into gross sales and refunds."""
    amount = amounts.finite_or_null("sales")
    return (
        fact.groupBy(month_start("dt").alias("month"))
        .agg(
            count_if(amount < 0).alias("n_refunds"),
            amounts.total_or_zero(when(amount > 0, amount)).alias("gross_sales"),
            amounts.total_or_zero(when(amount < 0, -amount)).alias("refunded"),
        )
        .select(
            month_label("month").alias("ym"),
            "n_refunds",
            "gross_sales",
            "refunded",
            try_divide("refunded", "gross_sales").alias("refund_rate"),
        )
    )


def _pre_aggregate_lines(lines: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Pre-aggregate lines, since a rollup or cube replicates each row once per grouping set."""
    return lines.groupBy(*keys).agg(
        count("*").alias("n_lines"), amounts.subtotal("sales").alias("sales")
    )


def geo_rollup(fact: DataFrame) -> DataFrame:
    """Roll up line counts, customer counts and sales by postal code, city, state and overall."""
    geo_columns = ["state", "city", "postal_code"]
    levels = lit(["postal_code", "city", "state", "total"])
    return (
        _pre_aggregate_lines(fact, [*geo_columns, "customer_id"])
        .rollup(*geo_columns)
        .agg(
            get(levels, bit_count(grouping_id())).alias("geo_level"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("customer_id").alias("n_customers"),
            total_sales(),
        )
        .select("geo_level", *geo_columns, "n_lines", "n_customers", "total_sales")
    )


def master_cube(master: DataFrame) -> DataFrame:
    """Build a cube of line counts, order counts and sales by region, segment and category."""
    dimensions = ["sales_region", "segment", "category"]
    lines = master.select(
        *[null_if_empty(name).alias(name) for name in [*dimensions, "order_id"]],
        amounts.parse_amount("sales").alias("sales"),
    )
    return (
        _pre_aggregate_lines(lines, [*dimensions, "order_id"])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("order_id").alias("n_orders"),
            total_sales(),
        )
        .select("rolled_up", *dimensions, "n_lines", "n_orders", "total_sales")
    )
