"""Customer reports. All handle data skew, where one account has a large share of the lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    lower,
    months_between,
    trim,
    when,
    zeroifnull,
)

from orderline.analytics.sales import TOP_N, ranking_order, total_sales
from orderline.functions import amounts
from orderline.functions.dates import month_label, month_start
from orderline.functions.text import null_if_empty
from orderline.operators.components import connected_components
from orderline.operators.ordered import with_running_columns, top_k_per_group
from orderline.workspace import materialize

N_SCORES = 5


def rank_top_customers(totals: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """Rank customers by ``total_sales`` within each ``key`` group and keep the top ``n``."""
    ranked = top_k_per_group(
        totals, [key], ranking_order("customer_id"), n, "sales_rank"
    )
    return ranked.select(key, "sales_rank", "customer_id", "total_sales")


def get_top_customers_by_state(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` customers by sales in each state."""
    valid_lines = fact.filter(col("customer_id").isNotNull())
    return rank_top_customers(
        valid_lines.groupBy("state", "customer_id").agg(total_sales()), "state", n
    )


def compute_running_sales(fact: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running sales."""
    orders = materialize(
        fact.dropna(subset=["customer_id", "order_id", "dt"])
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("dt").alias("order_dt"),
            zeroifnull(amounts.subtotal("sales")).alias("sales"),
        )
    )
    history = with_running_columns(
        orders,
        ["customer_id"],
        ["order_dt", "order_id"],
        totals={
            "order_no": lit(1),
            "cents": amounts.to_cents("sales"),
            "remainder": amounts.subcent_remainder("sales"),
        },
        previous={"previous_dt": col("order_dt")},
    )
    return history.select(
        "customer_id",
        "order_id",
        "order_dt",
        "order_no",
        datediff("order_dt", "previous_dt").alias("days_since_previous"),
        amounts.rounded("sales").alias("order_sales"),
        amounts.amount_from_parts("cents", "remainder").alias("running_sales"),
    )


def build_customer_profiles(fact: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase, order count and total sales."""
    customers = materialize(
        fact.dropna(subset=["customer_id", "dt"])
        .groupBy("customer_id")
        .agg(
            F.max("dt").alias("last_dt"),
            count_distinct("order_id").alias("n_orders"),
            amounts.total_or_zero("sales").alias("total_sales"),
        )
    )
    as_of_date = customers.agg(F.max("last_dt")).scalar()
    recency = datediff(as_of_date, "last_dt").alias("recency_days")
    return customers.select("customer_id", recency, "n_orders", "total_sales")


def compute_rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by recency, frequency and monetary value (RFM) quintile.

    Scores depend on the share of customers ranked strictly lower. To avoid sorting customers, only
    distinct values are sorted, giving up to fifteen thresholds to compare each customer against.
    """
    customers = build_customer_profiles(fact)
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("n_orders").cast("double"),
        "m_score": col("total_sales"),
    }
    histogram = materialize(
        customers.select(*[metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("n"))
    )
    cumulative_counts = with_running_columns(
        histogram, ["measure"], ["merit"], totals={"n_up_to": col("n")}
    )
    score = expr(f"1 + {N_SCORES} * (n_up_to - n) div {max(customers.count(), 1)}")
    thresholds = cumulative_counts.groupBy("measure", score.alias("score")).agg(
        F.min("merit").alias("least")
    )

    scores: dict[str, Column] = dict.fromkeys(metrics, lit(1))
    for measure, value, threshold in sorted(thresholds.collect()):
        scores[measure] = when(metrics[measure] >= threshold, value).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by first purchase month."""
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        fact.dropna(subset=["customer_id", "dt"])
        .groupBy("customer_id", month_start("dt").alias("month"))
        .agg(amounts.subtotal("sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"), total_sales())
        .select(
            month_label("cohort").alias("cohort_ym"),
            months_since,
            "n_active",
            cohort_size.alias("cohort_size"),
            (col("n_active") / cohort_size).alias("retention"),
            "total_sales",
        )
    )


def resolve_customer_identities(master: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a matching name and postal code.

    Each id is linked only to the minimum id with the same match key. This yields the same
    connected components as linking all pairs, with a linear rather than quadratic edge count.
    """
    match_keys = ["name", "code"]
    aliases = materialize(
        master.filter(col("customer_id") != "")
        .select(
            "customer_id",
            null_if_empty(lower(trim("customer_name"))).alias("name"),
            null_if_empty(trim("postal_code")).alias("code"),
        )
        .distinct()
    )
    shared_keys = materialize(
        aliases.dropna()
        .groupBy(*match_keys)
        .agg(F.min("customer_id").alias("least_id"), count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    components = connected_components(
        aliases.join(shared_keys, match_keys), "customer_id", "least_id"
    )
    components = components.toDF("customer_id", "group_id")
    sizes = materialize(
        components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    return (
        aliases.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .join(sizes, "group_id", "left")
        .select(
            "customer_id",
            "group_id",
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def get_top_resolved_customers(master: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` identity groups by sales across all their customer ids."""
    customer_sales = (
        master.withColumn("sales", amounts.parse_amount("sales"))
        .groupBy("customer_id")
        .agg(amounts.subtotal("sales").alias("sales"))
    )
    return (
        customer_sales.join(resolve_customer_identities(master), "customer_id")
        .groupBy("group_id", "group_size")
        .agg(total_sales())
        .orderBy(*ranking_order("group_id"))
        .limit(n)
    )
