"""Entry points that run the analytics reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderline.analytics import customers, dimensions, orders, products, sales, sketches
from orderline.analytics.centrality import compute_pagerank
from orderline.operators.places import match_places
from orderline.sources.lake import Lake
from orderline.sources.tables import read_fact, read_table, save_table


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by day."""
    return sales.sales_by_day(read_fact(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by month."""
    return sales.sales_by_month(read_fact(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales."""
    return sales.top_by_sales(read_fact(spark, data_dir), "state")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales."""
    return sales.top_by_sales(read_fact(spark, data_dir), "customer_id")


def monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with year-over-year growth."""
    return sales.year_over_year(read_fact(spark, data_dir))


def monthly_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales and refunds by month."""
    return sales.refunds_by_month(read_fact(spark, data_dir))


def state_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, rank and year-over-year growth by state and month."""
    return sales.state_year_over_year(read_fact(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with 7-day and 28-day moving averages and year-to-date totals."""
    return sales.sales_trend(read_fact(spark, data_dir))


def geo_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line counts, customer counts and sales from postal code to grand total."""
    return sales.geo_rollup(read_fact(spark, data_dir))


def region_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of line counts, order counts and sales by region, segment and category."""
    return sales.master_cube(read_table(spark, data_dir, "master_lines"))


def place_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each state and city spelling to its canonical place, with totals for both."""
    return match_places(read_fact(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, flagging orders with conflicting lines."""
    return orders.summarise_orders(read_fact(spark, data_dir))


def ship_lag_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-ship lag statistics by ship mode and month."""
    return orders.compute_ship_lags(read_fact(spark, data_dir))


def unshipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unshipped line counts and sales at the end of each day."""
    return orders.compute_daily_backlog(read_fact(spark, data_dir))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales in each state."""
    return customers.get_top_customers_by_state(read_fact(spark, data_dir))


def customer_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order sequence, with days between orders and running sales."""
    return customers.compute_running_sales(read_fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(read_fact(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention by first-purchase cohort."""
    return customers.compute_cohort_retention(read_fact(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that resolve to the same person."""
    return customers.resolve_customer_identities(
        read_table(spark, data_dir, "master_lines")
    )


def top_linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales after identity resolution."""
    return customers.get_top_resolved_customers(
        read_table(spark, data_dir, "master_lines")
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the customer location history."""
    history = dimensions.build_location_history(read_fact(spark, data_dir))
    return save_table(history, Lake.scratch(spark).path("customer_locations"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the date dimension for the fact table."""
    calendar = dimensions.build_date_dimension(read_fact(spark, data_dir))
    return save_table(calendar, Lake.scratch(spark).path("calendar"))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales, with cumulative share and ABC class."""
    return products.assign_abc_classes(read_fact(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that occur in at least five orders."""
    return products.find_product_pairs(read_fact(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size."""
    return products.frequent_sets(read_fact(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return compute_pagerank(read_fact(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four grains from stored sketches."""
    customer_sketches = sketches.build_customer_sketches(read_fact(spark, data_dir))
    stored_sketches = save_table(
        customer_sketches, Lake.scratch(spark).path("customer_sketches")
    )
    return sketches.estimate_active_customers(stored_sketches)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line amounts by state."""
    return sketches.estimate_sales_quantiles(read_fact(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for roughly 0.5% or more of a year's lines."""
    return sketches.estimate_frequent_products(read_fact(spark, data_dir))
