"""Recommend products that a customer has not bought yet but similar customers have.

Customers are clustered by purchase history. Each cluster ranks products by its number of buyers,
and a customer is recommended the top-ranked products they have not bought. For a customer with n
products, the top n + 10 of a ranking contain at least ten new ones. This yields enough
recommendations without a cross join between customers and the full catalogue.
"""

from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orderline.models.clustering import cluster_customers
from orderline.models.holdout import get_cutoff_date
from orderline.operators.ordered import with_running_columns, top_k_per_group
from orderline.operators.rows import replicate_rows
from orderline.workspace import materialize

HELD_OUT_DAYS = 90
N_RECOMMENDATIONS = 10
N_CLUSTERS = 24
N_HASH_FEATURES = 8_192

# ID of the ranking over all customers, used as a fallback when a cluster's ranking is too short.
_GLOBAL_CLUSTER_ID = N_CLUSTERS


def _cluster_by_purchases(history: DataFrame) -> DataFrame:
    """Assign each customer a cluster ID (``taste``). Feature hashing bounds the row size."""
    hash_bucket = pmod(xxhash64("product_id"), lit(N_HASH_FEATURES)).cast("string")
    hashed = materialize(
        history.groupBy("customer_id").agg(collect_set(hash_bucket).alias("slots"))
    )
    vocabulary = list(map(str, range(N_HASH_FEATURES)))
    counts = CountVectorizerModel.from_vocabulary(
        vocabulary, "slots", "owns"
    ).transform(hashed)
    vectors = Normalizer(inputCol="owns", outputCol="features").transform(counts)
    clustered = cluster_customers(vectors, N_CLUSTERS, tolerance=0.01, max_passes=15)
    return clustered.select("customer_id", col("cluster").alias("taste"))


def _rank_products_by_cluster(
    history: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank purchased products by buyer count, per cluster and globally, in the ``place`` column."""
    cluster_counts = (
        history.join(
            customers.filter(col("taste") != _GLOBAL_CLUSTER_ID), "customer_id"
        )
        .groupBy("taste", "product_id")
        .agg(count("*").alias("n_buyers"))
    )
    buyer_counts = materialize(
        cluster_counts.unionByName(
            popularity.withColumn("taste", lit(_GLOBAL_CLUSTER_ID))
        )
    )
    order_by = [desc("n_buyers"), "product_id"]
    return materialize(
        with_running_columns(
            buyer_counts, ["taste"], order_by, totals={"place": lit(1)}
        )
    )


def recommend_products(
    fact: DataFrame, n_recommendations: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend products as of 90 days before the latest date, and flag those bought afterwards."""
    purchase_keys = ["customer_id", "product_id"]
    purchases = materialize(
        fact.dropna(subset=[*purchase_keys, "dt"])
        .groupBy(*purchase_keys)
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )
    cutoff = get_cutoff_date(purchases, "last_dt", HELD_OUT_DAYS)
    history = purchases.filter(col("first_dt") <= cutoff).select(*purchase_keys)

    popularity = materialize(
        history.groupBy("product_id").agg(count("*").alias("n_buyers"))
    )
    customers = materialize(
        history.groupBy("customer_id")
        .agg((count("*") + n_recommendations).alias("depth"))
        .join(_cluster_by_purchases(history), "customer_id", "left")
        .fillna({"taste": _GLOBAL_CLUSTER_ID})
    )
    rankings = _rank_products_by_cluster(history, customers, popularity)

    ranking_lengths = rankings.groupBy("taste").agg(count("*").alias("length"))
    ids_with_fallback = array_distinct(array("taste", lit(_GLOBAL_CLUSTER_ID)))
    cluster_ids = when(col("length") < col("depth"), ids_with_fallback).otherwise(
        array("taste")
    )
    customer_clusters = customers.join(broadcast(ranking_lengths), "taste").select(
        "customer_id", "depth", explode(cluster_ids).alias("taste")
    )
    candidates = (
        replicate_rows(customer_clusters, col("depth"), "place")
        .join(rankings, ["taste", "place"])
        .groupBy(*purchase_keys)
        .agg(F.min(struct("taste", "place")).alias("standing"))
        .join(purchases, purchase_keys, "left")
        .filter(col("first_dt").isNull() | (col("first_dt") > cutoff))
    )
    recommendations = top_k_per_group(
        candidates, ["customer_id"], ["standing"], n_recommendations, "rec_rank"
    )
    bought_later = col("first_dt").isNotNull().alias("bought_later")
    return recommendations.select("customer_id", "rec_rank", "product_id", bought_later)
