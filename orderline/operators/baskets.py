"""Exact product co-occurrence counts for orders of any size.

A self-join of order lines is quadratic in order size. Instead, only *narrow* orders (up to a few
dozen products) are exploded into pairs, which bounds the cost per line. *Wide* orders are still
counted exactly, using membership lookups:

* The wide orders containing a known pair or itemset are found by joining on its products.
* Products that appear in exactly the same wide orders form an equivalence class (``kin``) and are
  paired as a unit. One huge order thus collapses to a single row, and each additional order can
  only split the classes it overlaps. Classes are paired in tiles distributed across the cluster.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from orderline.session import parallelism
from orderline.workspace import materialize, release_materialized

TILE_SIZE = 64

# A product in more wide orders than this gets its own class, so its order IDs are never collected.
_MAX_SIMILAR_ORDERS = 256
_PAIR_COLUMNS = ["product_a", "product_b"]
_ITEMSET_COLUMNS = ["prefix", "product_id"]


@dataclass(frozen=True)
class Baskets:
    """Orders as sets of products, with one row per ``order_id`` and ``product_id``.

    ``kin`` maps each product in a wide order to its equivalence class (``kin``) and its number of
    wide orders (``n_wide``).
    """

    members: DataFrame
    narrow: DataFrame
    wide: DataFrame
    kin: DataFrame
    tile_size: int

    @classmethod
    def of(cls, fact: DataFrame, tile_size: int = TILE_SIZE) -> "Baskets":
        """Materialize a fact table's baskets. Those with over ``tile_size`` products are wide."""
        members = materialize(fact.select("order_id", "product_id").dropna().distinct())
        order_sizes = members.groupBy("order_id").count()
        wide_orders = _materialize_or_empty(
            order_sizes.filter(col("count") > tile_size)
        )
        wide = _materialize_or_empty(members.join(wide_orders, "order_id", "left_semi"))
        wide_counts = _materialize_or_empty(
            wide.groupBy("product_id").agg(F.count("*").alias("n_wide"))
        )
        is_within_limit = col("n_wide") <= _MAX_SIMILAR_ORDERS
        order_ids = sort_array(collect_list(when(is_within_limit, col("order_id"))))
        signature = struct(
            order_ids.alias("orders"), when(~is_within_limit, col("product_id"))
        )
        product_classes = _materialize_or_empty(
            wide.join(wide_counts, "product_id")
            .groupBy("product_id", "n_wide")
            .agg(unhex(md5(to_json(signature))).alias("kin"))
        )
        narrow = members.join(wide_orders, "order_id", "left_anti")
        return cls(members, narrow, wide, product_classes, tile_size)

    def count(self) -> int:
        """Return the number of baskets."""
        return self.members.select("order_id").distinct().count()

    def products(self) -> DataFrame:
        """Return each ``product_id`` with its basket count, ``n_baskets``."""
        return self.members.groupBy("product_id").agg(F.count("*").alias("n_baskets"))

    def frequent_pairs(self, products: DataFrame, min_count: int) -> DataFrame:
        """Return pairs of ``products`` whose co-occurrence count ``n_both`` >= ``min_count``.

        Pairs are ordered so that ``product_a`` < ``product_b``. A frequent pair either appears in
        a narrow order, or both its products appear in at least ``min_count`` wide orders. Only
        the equivalence classes of those products are paired.
        """
        narrow = self.narrow.join(products, "product_id", "left_semi")
        narrow_pairs = self._with_wide_orders(self._pairs_in(narrow, min_count))
        frequent_in_wide = self.kin.filter(col("n_wide") >= min_count)
        wide_pairs = (
            self._kin_pairs(frequent_in_wide)
            .filter(col("n_shared") >= min_count)
            .join(
                frequent_in_wide.selectExpr("kin AS one", "product_id AS product_a"),
                "one",
            )
            .hint("rebalance", "product_a")
            .join(
                frequent_in_wide.selectExpr("kin AS other", "product_id AS product_b"),
                "other",
            )
            .filter("product_a < product_b")
        )
        return (
            narrow_pairs.select(*_PAIR_COLUMNS, expr("n_narrow + n_shared AS n_both"))
            .union(wide_pairs.select(*_PAIR_COLUMNS, "n_shared"))
            .filter(col("n_both") >= min_count)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.max("n_both").alias("n_both"))
        )

    def narrow_pairs(self) -> DataFrame:
        """Materialize narrow-order counts (``n_narrow``) per pair ``product_a`` < ``product_b``."""
        return self._pairs_in(self.narrow, 1)

    def neighbour_counts(self, narrow_pairs: DataFrame | None = None) -> DataFrame:
        """Count the co-purchased products (``n_neighbours``) of each ``product_id`` that has any.

        Pass an existing :meth:`narrow_pairs` result to avoid recomputing it.
        """
        pairs = self.narrow_pairs() if narrow_pairs is None else narrow_pairs
        class_sizes = self.kin.groupBy(col("kin").alias("other")).count()
        class_degrees = (
            self._kin_pairs(self.kin)
            .join(class_sizes, "other")
            .groupBy("one")
            .sum("count")
        )
        wide_degrees = self.kin.join(class_degrees.toDF("kin", "n"), "kin").selectExpr(
            "product_id", "n - 1 n"
        )
        narrow_only_pairs = self._with_wide_orders(pairs).filter("n_shared = 0")
        return (
            wide_degrees.union(
                narrow_only_pairs.select(explode(array(*_PAIR_COLUMNS)), lit(1))
            )
            .groupBy("product_id")
            .agg(F.sum("n").alias("n_neighbours"))
        )

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return itemsets of two or more ``products`` with ``n_orders`` >= ``min_count``.

        As in Apriori, itemsets grow from the frequent pairs by one product per iteration. Within
        a narrow order, two frequent itemsets that differ only in their last product form a
        candidate. Wide orders are checked only for candidates built from globally frequent subsets.
        """
        frequent_products = materialize(
            self.products().filter(col("n_baskets") >= min_count)
        )
        pairs = materialize(self.frequent_pairs(frequent_products, min_count))
        levels = [
            pairs.select(array("product_a"), "product_b", "n_both").toDF(
                *_ITEMSET_COLUMNS, "n_orders"
            )
        ]
        empty_prefix = {"prefix": array().cast("array<string>")}
        narrow = _extend_itemsets(
            self.narrow.join(frequent_products, "product_id", "left_semi").withColumns(
                empty_prefix
            )
        )
        wide = self._grow_wide(
            self.wide.withColumns(empty_prefix), pairs.withColumns(empty_prefix)
        )
        occurrences: list[DataFrame] = []
        while not levels[-1].isEmpty():
            itemsets, previous_occurrences = levels[-1], occurrences
            occurrences = [
                _materialize_or_empty(df.join(itemsets, _ITEMSET_COLUMNS, "left_semi"))
                for df in (narrow, wide)
            ]
            release_materialized(*previous_occurrences)
            extensions = (
                itemsets.toDF("prefix", "product_a", "n_orders")
                .join(pairs, "product_a")
                .join(
                    itemsets.toDF("prefix", "product_b", "n"),
                    ["prefix", "product_b"],
                    "left_semi",
                )
            )
            narrow, wide = _extend_itemsets(occurrences[0]), self._grow_wide(
                occurrences[1], extensions
            )
            support_counts = (
                narrow.unionByName(wide)
                .groupBy(*_ITEMSET_COLUMNS)
                .agg(F.count("*").alias("n_orders"))
            )
            levels.append(
                materialize(support_counts.filter(col("n_orders") >= min_count))
            )
        release_materialized(frequent_products, *occurrences)
        products = array_append("prefix", col("product_id")).alias("products")
        return reduce(DataFrame.unionByName, levels).select(products, "n_orders")

    def _pairs_in(self, narrow: DataFrame, min_count: int) -> DataFrame:
        """Count narrow-order pairs (``n_narrow``), pruning any that cannot reach ``min_count``."""
        item_lists = narrow.groupBy("order_id").agg(_collect_sorted_products())
        max_shared_wide = least(zeroifnull("wide_a"), zeroifnull("wide_b"))
        return materialize(
            _explode_item_pairs(item_lists)
            .groupBy(col("one").alias("product_a"), col("other").alias("product_b"))
            .agg(F.count("*").alias("n_narrow"))
            .join(
                self.kin.selectExpr("product_id product_a", "n_wide wide_a"),
                "product_a",
                "left",
            )
            .join(
                self.kin.selectExpr("product_id product_b", "n_wide wide_b"),
                "product_b",
                "left",
            )
            .filter(col("n_narrow") + max_shared_wide >= min_count)
        )

    def _with_wide_orders(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_shared``, the number of wide orders that also contain each narrow-order pair."""
        rarer_first = expr(
            "if(wide_a <= wide_b, array(product_a, product_b), array(product_b, product_a))"
        )
        shared_counts = (
            pairs.filter("wide_a > 0 and wide_b > 0")
            .withColumn("product_id", rarer_first[0])
            .join(self.wide, "product_id")
            .withColumn("product_id", rarer_first[1])
            .join(self.wide, ["order_id", "product_id"], "left_semi")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.count("*").alias("n_shared"))
        )
        return pairs.join(shared_counts, _PAIR_COLUMNS, "left").fillna({"n_shared": 0})

    def _kin_pairs(self, product_classes: DataFrame) -> DataFrame:
        """Count shared wide orders per pair of classes, including reversed pairs and self-pairs."""
        order_classes = _materialize_or_empty(
            self.wide.join(product_classes, "product_id")
            .select("order_id", "kin")
            .distinct()
        )
        tile_counts = order_classes.groupBy("order_id").agg(
            ceil(F.count("*") / self.tile_size).alias("n")
        )
        tiles = (
            order_classes.join(_materialize_or_empty(tile_counts), "order_id")
            .groupBy("order_id", pmod(xxhash64("kin"), "n").alias("tile"))
            .agg(collect_list("kin").alias("items"))
        )
        return (
            _explode_item_pairs(tiles)
            .select("one", "other")
            .union(_generate_cross_tile_pairs(tiles))
            .union(order_classes.select("kin", "kin"))
            .groupBy(
                least("one", "other").alias("a"), greatest("one", "other").alias("b")
            )
            .agg(F.count("*").alias("n_shared"))
            .withColumn("one", explode(array_distinct(array("a", "b"))))
            .selectExpr("one", "if(one = a, b, a) AS other", "n_shared")
        )

    def _grow_wide(self, occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
        """Extend itemsets ending in ``product_a`` with ``product_b`` if the order contains it."""
        extended_prefix = array_append("prefix", col("product_a")).alias("prefix")
        return (
            occurrences.withColumnRenamed("product_id", "product_a")
            .join(extensions, ["prefix", "product_a"])
            .select("order_id", extended_prefix, col("product_b").alias("product_id"))
            .join(self.wide, ["order_id", "product_id"], "left_semi")
        )


def _materialize_or_empty(df: DataFrame) -> DataFrame:
    """Materialize ``df``. If it is empty, ``limit(0)`` lets the optimizer prune downstream work."""
    materialized = materialize(df)
    return materialized.limit(0) if materialized.isEmpty() else materialized


def _explode_item_pairs(item_lists: DataFrame) -> DataFrame:
    """Explode short ``items`` arrays into pairs of an item (``one``) and each later ``other``."""
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    exploded = item_lists.select("*", posexplode("items").alias("place", "one"))
    return exploded.withColumn("other", explode(remaining_items))


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair items across an order's tiles, replicating tiles to spread the work over the cluster."""
    replicated_tiles = tiles.filter(col("tile") > 0).select(
        "order_id",
        explode(sequence(lit(0), col("tile") - 1)).alias("tile"),
        col("items").alias("visiting"),
    )
    return (
        replicated_tiles.repartition(
            parallelism(tiles.sparkSession), "order_id", "tile"
        )
        .join(tiles, ["order_id", "tile"])
        .select(explode("items").alias("one"), "visiting")
        .select("one", explode("visiting").alias("other"))
    )


def _collect_sorted_products() -> Column:
    return sort_array(collect_list("product_id")).alias("items")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Combine a narrow order's itemsets that share a ``prefix`` into candidates one item larger."""
    prefix_groups = (
        occurrences.groupBy("order_id", "prefix")
        .agg(_collect_sorted_products())
        .filter("size(items) > 1")
    )
    extended_prefix = array_append("prefix", col("one")).alias("prefix")
    return _explode_item_pairs(prefix_groups).select(
        "order_id", extended_prefix, col("other").alias("product_id")
    )
