"""Test the skew-handling operators against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from orderline.analytics import centrality
from orderline.analytics.centrality import DAMPING, compute_pagerank
from orderline.analytics.products import find_product_pairs, frequent_sets
from orderline.operators.baskets import Baskets
from orderline.operators.components import connected_components
from orderline.operators.ordered import join_as_of, with_running_columns
from orderline.operators.rows import replicate_rows
from tests.builders import fact, create_df, line
from tests.comparison import assert_same_rows

# At this tile size, orders with three or more products count as wide. The fixture has over twenty.
TILE_SIZE = 2


@pytest.mark.parametrize("keys", [["name"], []])
def test_running_columns_carry_state_across_blocks(spark, keys):
    rng = Random(1)
    names = ["hot"] * 9 + [None, "a", "z"]
    rows = [(rng.choice(names), n, n if n % 150 == 7 else None) for n in range(400)]
    rows += [("hot", -1, 5)]
    result_df = with_running_columns(
        create_df(spark, "name string, place int, value int", rows),
        keys,
        ["place"],
        totals={"number": lit(1), "total": col("value")},
        previous={"before": col("value")},
    )
    expected = []
    states = defaultdict(lambda: (0, 0, None))
    for name, position, value in sorted(rows, key=lambda row: row[1]):
        group = name if keys else None
        count, total, previous_value = states[group]
        states[group] = (
            count + 1,
            total + (value or 0),
            previous_value if value is None else value,
        )
        expected.append((name, position, value, *states[group][:2], previous_value))
    assert_same_rows(result_df.collect(), expected)


def test_as_of_join_matches_latest_version_at_or_before_each_request(spark):
    rng = Random(2)

    def generate_events(count):
        names = ["hot"] * 6 + ["a", "b"]
        return [
            (rng.choice(names), rng.randrange(30), event_id)
            for event_id in range(count)
        ]

    requests = generate_events(150) + [("unknown", 9, 150)]
    versions = generate_events(60)
    joined_df = join_as_of(
        create_df(spark, "name string, asked int, request int", requests),
        create_df(spark, "name string, made int, version int", versions),
        ["name"],
        ("asked", "request"),
        ["made", "version"],
    )

    def get_latest_version(name, as_of):
        return max(
            (v[1:] for v in versions if v[0] == name and v[1] <= as_of),
            default=(None,) * 2,
        )

    assert_same_rows(
        joined_df.collect(), [(*row, *get_latest_version(*row[:2])) for row in requests]
    )


def test_row_replication_is_distributed_across_tasks(spark):
    df = create_df(
        spark, "name string, n long", [("none", 0), ("one", 1), ("many", 95)]
    )
    replicated_df = replicate_rows(df, col("n"), "copy", chunk_size=10)
    actual = replicated_df.select(
        "name", "copy", spark_partition_id().alias("task")
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual], [("one", 1), *[("many", n + 1) for n in range(95)]]
    )
    assert len({row.task for row in actual if row.name == "many"}) > 1


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (900, 900),
    ]
    actual = connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    ).collect()
    expected_star = [(node, 100) for node in [*range(101, 400), 500]]
    assert_same_rows(actual, [(node, 0) for node in range(1, 40)] + expected_star)


@pytest.fixture(scope="module")
def orders():
    rng = Random(4)
    sizes = [12, 11, 10, 9, 5, 5, 4, *[3] * 12, *[2] * 20, 1, 1]
    baskets = [set(rng.sample("abcdefghijké😀", size)) for size in sizes]
    return [
        baskets[0] | {"only in a giant"},
        *baskets[1:],
        *[set("abcd")] * 3,
        {"always alone"},
    ]


@pytest.fixture(scope="module")
def order_lines(spark, orders):
    rows = [
        line(order_id=f"O-{n}", product_id=p)
        for n, order in enumerate(orders)
        for p in order
    ]
    null_key_rows = [line(product_id=None), line(order_id=None, product_id="a")]
    return fact(spark, [*rows, *rows[:9], *null_key_rows])


def count_itemsets(orders, sizes):
    return Counter(
        s for order in orders for n in sizes for s in combinations(sorted(order), n)
    )


def test_wide_orders_are_not_exploded_into_all_pairs(spark):
    offsets_df = spark.range(20).selectExpr(
        "id AS order_id", "explode(sequence(0, 2999))"
    )
    lines_df = offsets_df.selectExpr(
        "string(order_id)", "string(order_id * 1500 + col) AS product_id"
    )
    baskets = Baskets.of(lines_df)
    assert (
        baskets.narrow.isEmpty()
        and baskets._kin_pairs(baskets.kin).count() == 21 + 2 * 20
    )
    counts = baskets.neighbour_counts().groupBy("n_neighbours").count().collect()
    assert sorted(counts) == [(2999, 3000), (4499, 19 * 1500)]


def test_product_pairs_are_exact_for_wide_orders(order_lines, orders):
    item_counts = Counter(product for order in orders for product in order)
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n / item_counts[a],
            n * len(orders) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in count_itemsets(orders, [2]).items()
        if n >= 3
    ]
    assert_same_rows(find_product_pairs(order_lines, 3, TILE_SIZE).collect(), expected)


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 4])
def test_frequent_itemsets_are_exact_for_wide_orders(order_lines, orders, tile_size):
    expected = [
        (list(products), len(products), n, n / len(orders))
        for products, n in count_itemsets(orders, range(2, 14)).items()
        if n >= len(orders) / 9
    ]
    assert max(row[1] for row in expected) > 2
    itemsets_df = frequent_sets(
        order_lines, min_baskets=4, one_basket_in=9, tile_size=tile_size
    )
    assert_same_rows(itemsets_df.collect(), expected)


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_pagerank_matches_reference_for_wide_orders(
    order_lines, orders, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(
        "orderline.analytics.centrality.BROADCAST_NODES", broadcast_nodes
    )
    weights = defaultdict(Counter)
    for order in orders:
        for source, target in permutations(order, 2):
            weights[source][target] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        contribs = {node: scores[node] / weights[node].total() for node in weights}
        incoming = {
            node: sum(contribs[n] * w for n, w in weights[node].items())
            for node in weights
        }
        scores = {
            node: (1 - DAMPING) / len(weights) + DAMPING * incoming[node]
            for node in weights
        }
    expected = [(node, len(weights[node]), scores[node]) for node in weights]
    assert_same_rows(
        compute_pagerank(order_lines, n_steps=3, tile_size=TILE_SIZE).collect(),
        expected,
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_pagerank_edge_count_does_not_grow_with_duplicate_baskets(
    spark, monkeypatch, broadcast_nodes
):
    edge_counts = []
    original_iterate = centrality._iterate

    def spy_iterate(hops, *args):
        edge_counts.extend(edges_df.count() for edges_df in hops)
        return original_iterate(hops, *args)

    monkeypatch.setattr(centrality, "_iterate", spy_iterate)
    monkeypatch.setattr(centrality, "BROADCAST_NODES", broadcast_nodes)
    products_expr = "explode(array('a', 'b', 'c')) AS product_id"
    ranks_df = compute_pagerank(
        spark.range(500).selectExpr("string(id) AS order_id", products_expr), n_steps=2
    )
    assert_same_rows(ranks_df.collect(), [(name, 2, 1 / 3) for name in "abc"])
    assert edge_counts == [3, 6]
