"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each edge stores its larger node ID in ``high`` and its smaller one in ``low``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from orderline.workspace import materialize, release_materialized


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are not a star centre or leaf, with their minimum neighbour (``least``)."""
    return (
        edges.withColumn("node", explode(array("low", "high")))
        .groupBy("node")
        .agg(F.min("low").alias("least"), count("*").alias("n_edges"))
        .filter((col("least") < col("node")) & (col("n_edges") > 1))
    )


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(unconverged, col("low") == col("node"), "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = edges.join(min_neighbours, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )
    materialized = materialize(new_edges.distinct())
    release_materialized(min_neighbours)
    return materialized


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the minimum node ID reachable from it.

    The minimum node of each component is omitted from the result.
    """
    oriented = links.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not (unconverged := materialize(_find_unconverged_nodes(edges))).isEmpty():
        previous_edges = edges
        edges = _small_star(_large_star(edges, unconverged))
        release_materialized(previous_edges, unconverged)
    release_materialized(unconverged)
    return edges.select(col("high").alias("node"), col("low").alias("component"))
