"""Date, product and customer location dimensions for the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lead,
    min_by,
    month,
    posexplode,
    quarter,
    row_number,
    struct,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from orderline.functions.dates import date_key, key_date, us_date
from orderline.operators.calendar import fill_calendar
from orderline.schemas import DATE, LONG, TEXT, struct_of

# Store each name and category with its last-seen date so that states can be merged.
_DATED_TEXT = struct_of(text=TEXT, seen=DATE)
_DESCRIPTION_COLUMNS = ("product_name", "category")
PRODUCT_STATE = struct_of(
    product_id=TEXT,
    product_name=_DATED_TEXT,
    category=_DATED_TEXT,
    first_sold=DATE,
    last_sold=DATE,
    n_lines=LONG,
)


def build_date_dimension(fact: DataFrame) -> DataFrame:
    """Build one row per day in the range of valid date keys, with lines ordered and shipped."""
    keys = posexplode(array("order_date_key", "ship_date_key")).alias("role", "key")
    daily_counts = (
        fact.select(keys)
        .groupBy("key")
        .agg(
            count_if(col("role") == 0).alias("n_ordered"),
            count_if(col("role") == 1).alias("n_shipped"),
        )
        .withColumn("dt", key_date("key"))
    )
    return fill_calendar(daily_counts).select(
        date_key("dt").alias("date_key"),
        col("dt").alias("calendar_date"),
        year("dt").alias("year_no"),
        quarter("dt").alias("quarter_no"),
        month("dt").alias("month_no"),
        weekofyear("dt").alias("iso_week"),
        (weekday("dt") + 1).alias("iso_weekday"),
        zeroifnull("n_ordered").alias("n_ordered"),
        zeroifnull("n_shipped").alias("n_shipped"),
    )


def merge_product_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per product, independent of input order and batching."""

    def get_latest(name: str) -> Column:
        entry = col(name)
        sort_key = struct(-unix_date(entry.seen), entry.text)
        return min_by(entry, when(entry.isNotNull(), sort_key)).alias(name)

    return states.groupBy("product_id").agg(
        *map(get_latest, _DESCRIPTION_COLUMNS),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        F.sum("n_lines").alias("n_lines"),
    )


def build_product_states(master: DataFrame) -> DataFrame:
    """Aggregate master rows into one ``PRODUCT_STATE`` row per product."""

    def with_last_seen(name: str) -> Column:
        entry = struct(col(name).alias("text"), col("last_sold").alias("seen"))
        return when(col(name) != "", entry)

    order_date = us_date("order_date")
    variants = (
        master.filter(col("product_id") != "")
        .groupBy("product_id", *_DESCRIPTION_COLUMNS)
        .agg(
            F.min(order_date).alias("first_sold"),
            F.max(order_date).alias("last_sold"),
            count(order_date).alias("n_lines"),
        )
        .filter(col("n_lines") > 0)
    )
    return merge_product_states(
        variants.withColumns(
            {name: with_last_seen(name) for name in _DESCRIPTION_COLUMNS}
        )
    )


def products(states: DataFrame) -> DataFrame:
    """Return the product dimension, with the latest name and category flattened to strings."""
    descriptions = [col(name).text.alias(name) for name in _DESCRIPTION_COLUMNS]
    return states.select(
        "product_id", *descriptions, "first_sold", "last_sold", "n_lines"
    )


def build_location_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer locations, each valid until the next change.

    Pre-aggregation limits the windows to one row per customer and day, regardless of line count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("dt")
    location = struct("state", "city")
    return (
        fact.dropna(subset=["customer_id", "dt", "state", "city"])
        .groupBy("customer_id", "dt", "state", "city")
        .agg(count("*").alias("n_lines"))
        .groupBy("customer_id", "dt")
        .agg(min_by(location, struct(-col("n_lines"), location)).alias("place"))
        .withColumn(
            "stayed", col("place").eqNullSafe(lag("place").over(customer_window))
        )
        .filter(~col("stayed"))
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            "place.*",
            col("dt").alias("valid_from"),
            lead("dt").over(customer_window).alias("valid_to"),
        )
    )
