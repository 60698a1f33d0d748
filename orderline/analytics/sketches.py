"""Approximate aggregations that use bounded-size sketches to avoid shuffling every line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from orderline.functions.amounts import finite_or_null
from orderline.functions.dates import month_label, month_start

# 2**14 registers give a standard error of 0.8 percent in at most 16 kB.
HLL_REGISTER_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000

# Tracking this many products bounds each count's error at 0.025 percent of the year's lines.
MAX_TRACKED_PRODUCTS = 10_000
MIN_FREQUENT_SHARE = 0.0045


def build_customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customer ids per state and month."""
    # Hash the ids first: an empty string is a valid id here, but the sketch would skip it.
    sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_REGISTER_BITS)
    return (
        fact.dropna(subset=["customer_id", "dt"])
        .groupBy("state", month_start("dt").alias("month"))
        .agg(count("*").alias("n_lines"), sketch.alias("customers"))
        .select("state", month_label("month").alias("ym"), "n_lines", "customers")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at the state-month, state, month and total grains."""
    grains = lit(["state_month", "state", "month", "total"])
    return (
        sketches.cube("state", "ym")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
        )
        .select("grain", "state", "ym", "n_lines", "n_customers")
    )


def estimate_sales_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the line amounts in each state."""
    estimates = percentile_approx("sales", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        fact.filter(finite_or_null("sales").isNotNull())
        .groupBy("state")
        .agg(
            count("*").alias("n_lines"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_frequent_products(
    fact: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return products estimated to account for at least ``min_share`` of a year's lines."""
    max_candidates = int(2 / min_share)
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(max_candidates),
        lit(MAX_TRACKED_PRODUCTS),
    )
    return (
        fact.dropna(subset=["product_id", "dt"])
        .groupBy(year("dt").alias("year_no"))
        .agg(count("*").alias("year_lines"), top_products.alias("leaders"))
        .select(
            "year_no", inline("leaders").alias("product_id", "n_lines"), "year_lines"
        )
        .filter(col("n_lines") >= col("year_lines") * min_share)
    )
