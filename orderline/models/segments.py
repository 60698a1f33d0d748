"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from orderline.analytics.customers import build_customer_profiles
from orderline.models.clustering import cluster_customers

N_SEGMENTS = 5


def segment_customers(fact: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each customer's standardised RFM features and 1-based k-means ``segment_no``.

    Orders and sales are log-transformed so that the largest account does not form its own segment.
    """
    features = {
        "recency_z": col("recency_days").cast("double"),
        "orders_z": log1p("n_orders"),
        "sales_z": log1p(greatest("total_sales", lit(0.0))),
    }
    customers = build_customer_profiles(fact)
    stats = [
        array(F.min(x), F.max(x), avg(x), stddev_pop(x)) for x in features.values()
    ]
    standardised = [
        (
            (features[name] - mean) / stddev if min_value != max_value else lit(0.0)
        ).alias(name)
        for name, (min_value, max_value, mean, stddev) in zip(
            features, customers.agg(*stats).first()
        )
    ]
    vectors = customers.select("customer_id", *standardised).withColumn(
        "features", array_to_vector(array(*features))
    )
    clustered = cluster_customers(vectors, n_segments, tolerance=0.01, max_passes=100)
    return clustered.select(
        "customer_id", *features, (col("cluster") + 1).alias("segment_no")
    )
