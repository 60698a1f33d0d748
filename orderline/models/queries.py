"""Entry points that train and backtest the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderline.models.forecast import forecast_state_sales
from orderline.models.recommendations import recommend_products
from orderline.models.repeat_purchase import predict_repeat_purchases
from orderline.models.segments import segment_customers
from orderline.models.ship_days import predict_ship_days
from orderline.sources.tables import read_fact


def state_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, naive baseline and actual sales by state for the last 28 days."""
    return forecast_state_sales(read_fact(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardised recency, orders and sales, and one of five segments."""
    return segment_customers(read_fact(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 90 days."""
    return predict_repeat_purchases(read_fact(spark, data_dir))


def ship_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to ship for order lines in the last 90 days."""
    return predict_ship_days(read_fact(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and flag those they later purchased."""
    return recommend_products(read_fact(spark, data_dir))
