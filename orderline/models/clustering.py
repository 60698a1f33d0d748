"""K-means customer clustering that is deterministic regardless of input partitioning and order."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderline.session import parallelism

SEED = 7


def cluster_customers(
    features_df: DataFrame, k: int, tolerance: float, max_passes: int
) -> DataFrame:
    """Add a zero-based ``cluster`` column. Requires ``customer_id`` and a ``features`` vector."""
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    n_partitions = parallelism(features_df.sparkSession)
    sorted_df = features_df.repartition(
        n_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    kmeans = KMeans(
        k=k, seed=SEED, tol=tolerance, maxIter=max_passes, predictionCol="cluster"
    )
    return kmeans.fit(sorted_df).transform(features_df)
