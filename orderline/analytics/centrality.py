"""Weighted PageRank of products, where an edge's weight is the number of orders containing both.

A product's ``strength`` is its weighted degree, and its contribution is its score divided by its
strength. Narrow orders are aggregated into edges once, before iterating. Wide orders are never
expanded into edges. Each becomes a ``hub`` node that sums its products' contributions in every
iteration, and each product receives the sums of its hubs minus its own contribution to each.

Links are partitioned once and cached. Only scores and their partial sums are shuffled or broadcast.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    stack,
)

from orderline.operators.baskets import TILE_SIZE, Baskets
from orderline.session import estimate_task_count
from orderline.workspace import cached, materialize, release_materialized

DAMPING = 0.85
N_ITERATIONS = 20

# Up to this many products and hubs (two numbers each), scores are broadcast so iterations need no
# shuffle. This also bounds each node's in-degree, as its incoming links share one partition.
BROADCAST_NODES = 1_000_000

_EDGES_PER_TASK = 10_000_000
_CHECKPOINT_INTERVAL = 2


def _assign_node_ids(rows: DataFrame, key: str, parity: int) -> DataFrame:
    """Assign each ``key`` an even or odd ``node`` id. Sorting keeps task retries deterministic."""
    keys = rows.select(key).distinct().sortWithinPartitions(key)
    return materialize(
        keys.withColumn("node", 2 * monotonically_increasing_id() + parity)
    )


def _build_edges(pairs: DataFrame) -> DataFrame:
    """Expand each product pair into a weighted edge in each direction."""
    endpoints = stack(lit(2), "product_a", "product_b", "product_b", "product_a")
    return pairs.select(
        endpoints.alias("source", "node"), col("n_narrow").alias("weight")
    )


def _compute_node_strengths(edges: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Compute ``strength`` (weighted degree) and ``n_hubs`` for each product with a neighbour."""
    hub_sizes = materialize(hub_edges.groupBy("hub").count())
    return materialize(
        edges.selectExpr("node", "weight", "0 AS n_hubs")
        .union(hub_edges.join(hub_sizes, "hub").selectExpr("node", "count - 1", "1"))
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.sum("n_hubs").alias("n_hubs"))
    )


def _build_transitions(
    edges: DataFrame, hub_edges: DataFrame, strengths: DataFrame
) -> list[DataFrame]:
    """Build two transitions: scores to product and hub contributions, then back to products."""
    contributions = strengths.selectExpr(
        "node AS source", "node", "1 / strength AS weight"
    )
    into_hubs = hub_edges.join(strengths, "node").selectExpr(
        "node", "hub", "1 / strength"
    )
    from_hubs = hub_edges.selectExpr("hub", "node", "1")
    self_corrections = strengths.filter("n_hubs > 0").selectExpr(
        "node", "node", "-n_hubs"
    )
    return [
        contributions.union(into_hubs),
        edges.union(from_hubs).union(self_corrections),
    ]


def _iterate(
    transitions: list[DataFrame], products: DataFrame, n_hubs: int, n_steps: int
) -> DataFrame:
    """Run ``n_steps`` power iterations and return each product's ``score``."""
    n_products = products.count()
    uniform_score = 1 / max(n_products, 1)
    use_broadcast = n_products + n_hubs <= BROADCAST_NODES
    n_tasks = estimate_task_count(
        products.sparkSession, transitions[-1].count(), _EDGES_PER_TASK
    )
    scores = checkpoint = products.select("node", lit(uniform_score).alias("score"))
    weighted_sum = F.sum(col("weight") * col("score")).alias("score")
    damped_score = (1 - DAMPING) * uniform_score + DAMPING * col("score")
    with ExitStack() as caches:
        partitioned = [
            links.repartition(n_tasks, "node" if use_broadcast else "source")
            for links in transitions
        ]
        transitions = [caches.enter_context(cached(links)) for links in partitioned]
        # Populate the caches now; the planner only sees their partitioning once materialized.
        transitions[0].union(transitions[1]).count()
        for step in range(1, n_steps + 1):
            for links in transitions:
                sources = scores.toDF("source", "score")
                if use_broadcast:
                    sources = broadcast(sources)
                else:
                    sources = sources.repartition(n_tasks, "source").hint(
                        "shuffle_hash"
                    )
                scores = links.join(sources, "source").groupBy("node").agg(weighted_sum)
            scores = scores.withColumn("score", damped_score)
            if step % _CHECKPOINT_INTERVAL == 0 or step == n_steps:
                scores = materialize(scores)
                release_materialized(checkpoint)
                checkpoint = scores
    return scores


def compute_pagerank(
    fact: DataFrame, n_steps: int = N_ITERATIONS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute each co-purchased product's PageRank ``score`` over ``n_steps`` iterations."""
    products = _assign_node_ids(fact, "product_id", 1)
    lines = fact.join(products, "product_id").selectExpr(
        "order_id", "node AS product_id"
    )
    baskets = Baskets.of(lines, tile_size)
    pairs = baskets.narrow_pairs()
    hubs = _assign_node_ids(baskets.wide, "order_id", 0)
    hub_edges = materialize(
        baskets.wide.join(hubs, "order_id").selectExpr(
            "node AS hub", "product_id AS node"
        )
    )
    strengths = _compute_node_strengths(_build_edges(pairs), hub_edges)
    scores = _iterate(
        _build_transitions(_build_edges(pairs), hub_edges, strengths),
        strengths,
        hubs.count(),
        n_steps,
    )
    release_materialized(hubs, hub_edges)
    return (
        products.join(scores, "node")
        .join(
            baskets.neighbour_counts(pairs).withColumnRenamed("product_id", "node"),
            "node",
        )
        .select("product_id", "n_neighbours", "score")
    )
