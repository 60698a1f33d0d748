"""Product reports: ABC classification and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from orderline.analytics.sales import ranking_order, total_sales
from orderline.functions import amounts
from orderline.operators.baskets import TILE_SIZE, Baskets
from orderline.operators.ordered import with_running_columns
from orderline.workspace import materialize

# A product gets the first class whose threshold exceeds the sales percentage of all higher ranks.
ABC_THRESHOLDS = {"A": 80, "B": 95}

MIN_BASKETS = 5
INVERSE_MIN_SUPPORT = 2000


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative sales share."""
    totals = (
        fact.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(total_sales())
    )
    # Compare shares in whole cents so a product exactly on a threshold is classified correctly.
    sales_cents = (
        amounts.to_cents("total_sales") + amounts.subcent_remainder("total_sales") * 100
    )
    positive_totals = materialize(
        totals.filter(col("total_sales") > 0).withColumn("cents", sales_cents)
    )
    running_totals = {"sales_rank": lit(1), "up_to": col("cents")}
    ranked = with_running_columns(
        positive_totals, [], ranking_order("product_id"), totals=running_totals
    )
    grand_total = positive_totals.agg(F.sum("cents")).scalar()
    preceding_total = col("up_to") - col("cents")
    abc_class = lit("C")
    for name, percent in reversed(ABC_THRESHOLDS.items()):
        abc_class = when(preceding_total * 100 < grand_total * percent, name).otherwise(
            abc_class
        )
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        (col("up_to") / grand_total).alias("cum_share"),
        abc_class.alias("abc_class"),
    )


def find_product_pairs(
    fact: DataFrame, min_baskets: int = MIN_BASKETS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find product pairs that occur in at least ``min_baskets`` orders, with confidence and lift.

    Infrequent products are pruned first, since a pair cannot be more frequent than either product.
    """
    baskets = Baskets.of(fact, tile_size)
    frequent = materialize(baskets.products().filter(col("n_baskets") >= min_baskets))
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return (
        baskets.frequent_pairs(frequent, min_baskets)
        .join(frequent.toDF("product_a", "n_a"), "product_a")
        .join(frequent.toDF("product_b", "n_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "n_both",
            "n_a",
            "n_b",
            (n_both / n_a).alias("confidence"),
            (n_both * baskets.count() / (n_a * n_b)).alias("lift"),
        )
    )


def frequent_sets(
    fact: DataFrame,
    min_baskets: int = MIN_BASKETS,
    one_basket_in: int = INVERSE_MIN_SUPPORT,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` orders with support >= ``1 / one_basket_in``."""
    baskets = Baskets.of(fact, tile_size)
    n_baskets = baskets.count()
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(n_baskets / one_basket_in))
    ).select(
        "products",
        size("products").alias("n_products"),
        "n_orders",
        (col("n_orders") / n_baskets).alias("support"),
    )
