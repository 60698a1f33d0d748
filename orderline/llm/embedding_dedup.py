"""Near-duplicate embedding detection using a product quantisation index and exact verification."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from orderline.llm import arrays
from orderline.llm.clusters import find_connected_components, contract_to_stars
from orderline.llm.product_quantizer import ProductQuantizer, compute_candidate_mask
from orderline.llm.workers import ship_package
from orderline.operators.joins import broadcast_if_small, join_lookup
from orderline.session import parallelism, estimate_task_count
from orderline.workspace import materialize, release_materialized

_ENCODED_SCHEMA = (
    "node long, scope long, n_copies long, vector {}, "
    "list int, codes binary, error float, probes array<int>"
)
_MATCH_SCHEMA = "node long, n_links long, root long"
_INVERTED_LIST_KEYS = ["scope", "searched"]
_ENCODE_BATCH_ROWS = 512
_MIN_TILE_SIZE = 64
_ROWS_PER_TASK = 250_000


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    values = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _train_index(
    nodes_df: DataFrame, n_lists: int, n_subspaces: int, max_sample: int
) -> ProductQuantizer:
    """Train the index on vectors of the most common length, sampled by a hash of their id."""
    length_counts_df = nodes_df.groupBy(size("vector").alias("length")).count()
    length, n_vectors = length_counts_df.orderBy(desc("count"), "length").first()
    id_hash = xxhash64("first_id")
    hashed_df = nodes_df.filter(size("vector") == length).select(
        "node", id_hash.alias("lot")
    )
    passes_prefilter = col("lot") / 2.0**64 + 0.5 <= (2 * max_sample + 100) / n_vectors
    sample_ids_df = hashed_df.filter(passes_prefilter).orderBy("lot").limit(max_sample)
    sample_df = nodes_df.join(broadcast(sample_ids_df), "node").filter(
        size("vector") == length
    )
    vectors = sample_df.select("lot", "vector").toArrow().sort_by("lot")["vector"]
    return ProductQuantizer.fit(
        _l2_normalize(_to_scaled_matrix(vectors)), n_lists, n_subspaces
    )


def _encode(
    batch: pa.RecordBatch, index: ProductQuantizer, radius: float
) -> pa.RecordBatch:
    """Encode equal-length vectors, adding their inverted list, codes, error and lists to probe."""
    points = index.project(_l2_normalize(_to_scaled_matrix(batch["vector"])))
    list_ids, codes, errors = index.encode(points)
    is_probed = index.probes(points, list_ids, radius)
    is_probed[np.arange(len(list_ids)), list_ids] = True
    probes = is_probed.nonzero()[1].astype(np.int32)
    index_columns = {
        "list": list_ids.astype(np.int32),
        "codes": [row_codes.tobytes() for row_codes in codes],
        "error": errors,
        "probes": arrays.to_list_array(
            probes, arrays.sizes_to_offsets(is_probed.sum(axis=1))
        ),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | index_columns)


def _assign_tiles(encoded_df: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Partition each list's members and queries into tiles; return the rows and a count estimate.

    Members are hashed to a ``band`` and queries to a ``stripe``, so each pair shares exactly one
    tile. Tiles shrink below ``tile_size`` if one would exceed the workload of an average task.
    """
    n_probes = encoded_df.agg(F.sum(size("probes"))).first()[0]
    half_task_rows = n_probes // parallelism(encoded_df.sparkSession) // 2
    tile_size = min(tile_size, max(half_task_rows, _MIN_TILE_SIZE))
    probes_df = encoded_df.withColumn("searched", explode("probes"))
    is_member = col("searched") == col("list")
    grids_df = materialize(
        probes_df.groupBy(*_INVERTED_LIST_KEYS).agg(
            ceil(count_if(is_member) / tile_size).alias("n_bands"),
            ceil(count("*") / tile_size).alias("n_stripes"),
            count("*").alias("n_queries"),
        )
    ).filter("n_bands > 0")
    n_rows = grids_df.agg(F.sum(2 * col("n_queries") * col("n_bands"))).first()[0]
    probes_with_grid_df = probes_df.join(
        broadcast_if_small(grids_df), _INVERTED_LIST_KEYS
    )

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    common_cols = [*_INVERTED_LIST_KEYS, "node", "n_copies", "vector", "list"]
    queries_df = probes_with_grid_df.select(
        *common_cols,
        explode_buckets("n_bands").alias("band"),
        hash_to_bucket("n_stripes").alias("stripe"),
    )
    members_df = probes_with_grid_df.filter(is_member).select(
        *common_cols,
        *["codes", "error", "probes"],
        hash_to_bucket("n_bands").alias("band"),
        explode_buckets("n_stripes").alias("stripe"),
    )
    return members_df.unionByName(queries_df, allowMissingColumns=True), n_rows


def _search_tile(
    tile: pa.Table, index: ProductQuantizer, threshold: float, radius: float
) -> pa.Table:
    """Match a tile's queries to its members. Return link counts and star roots, not the pairs."""
    is_member = tile["codes"].is_valid()
    members = tile.filter(is_member)
    queries = tile.filter(pc.invert(is_member))
    if not len(members) or not len(queries):
        return pa.table(
            dict.fromkeys(["node", "n_links", "root"], pa.array([], pa.int64()))
        )
    member_vectors = _to_scaled_matrix(members["vector"])
    query_vectors = _to_scaled_matrix(queries["vector"])
    tables = index.distance_tables(
        index.project(_l2_normalize(query_vectors)), tile["searched"][0].as_py()
    )
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8)
    errors = members["error"].to_numpy()
    is_link = compute_candidate_mask(
        tables, codes.reshape(len(member_vectors), -1), errors, radius
    )

    # If two vectors probe each other's list, count the link once, from the smaller id.
    member_ids = members["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    probes = members["probes"].combine_chunks()
    is_probed = np.zeros((len(member_vectors), len(index.centroids)), bool)
    is_probed[probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()] = (
        True
    )
    is_link &= ~is_probed[:, queries["list"].to_numpy()] | (
        query_ids < member_ids[:, None]
    )

    rows = np.flatnonzero(is_link.any(axis=1))
    columns = np.flatnonzero(is_link.any(axis=0))
    member_vectors = member_vectors[rows]
    query_vectors = query_vectors[columns]
    norm_products = np.outer(
        np.linalg.norm(member_vectors, axis=1), np.linalg.norm(query_vectors, axis=1)
    )
    is_link = is_link[np.ix_(rows, columns)] & (
        member_vectors @ query_vectors.T / norm_products >= threshold
    )

    ids = np.concatenate([member_ids[rows], query_ids[columns]])
    n_links = np.concatenate(
        [
            is_link @ queries["n_copies"].to_numpy()[columns],
            members["n_copies"].to_numpy()[rows] @ is_link,
        ]
    )
    member_indices, query_indices = is_link.nonzero()
    leaves, centres = contract_to_stars(
        np.stack([member_indices, len(rows) + query_indices])
    )
    roots = ids.copy()
    roots[leaves] = ids[centres]
    return pa.table({"node": ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _find_similar_vectors(
    nodes_df: DataFrame, index: ProductQuantizer, threshold: float, tile_size: int
) -> DataFrame:
    """Run an indexed similarity self-join, returning per-tile rows for each linked node."""
    spark = nodes_df.sparkSession
    radius = math.sqrt(2 - 2 * threshold)
    ship_package(spark)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in arrays.group_indices(
                batch["vector"].value_lengths().to_numpy()
            ):
                for start in range(0, len(rows), _ENCODE_BATCH_ROWS):
                    yield _encode(
                        batch.take(rows[start : start + _ENCODE_BATCH_ROWS]),
                        index,
                        radius,
                    )

    schema = _ENCODED_SCHEMA.format(nodes_df.schema["vector"].dataType.simpleString())
    encoded_df = materialize(nodes_df.mapInArrow(encode_batches, schema))
    tiles_df, n_rows = _assign_tiles(encoded_df, tile_size)
    tile_keys = [*_INVERTED_LIST_KEYS, "band", "stripe"]
    matches_df = materialize(
        tiles_df.repartition(
            estimate_task_count(spark, n_rows, _ROWS_PER_TASK), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, index, threshold, radius), _MATCH_SCHEMA
        )
    )
    release_materialized(encoded_df)
    return matches_df


def _assign_components(distinct_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return each linked node's link count (``n_found``) and minimum reachable id (``least_id``)."""
    link_counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_found"))
    components_df = find_connected_components(matches_df.select("node", array("root")))
    node_roots_df = materialize(
        link_counts_df.join(distinct_df, "node")
        .join(components_df, "node", "left")
        .select(
            "node", "n_found", "first_id", coalesce("component", "node").alias("root")
        )
    )
    min_ids_df = node_roots_df.groupBy("root").agg(F.min("first_id").alias("least_id"))
    return join_lookup(node_roots_df, min_ids_df, ["root"]).select(
        "node", "n_found", "least_id"
    )


def group_similar_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    *,
    n_lists: int | None = None,
    n_subspaces: int = 8,
    max_sample: int = 32_768,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster vectors per ``label`` by linking pairs with cosine similarity >= ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns, per row, ``vec_id``, ``n_links`` (the
    number of directly linked rows), ``component_id`` (the smallest reachable id) and ``kept``.

    The index is trained on at most ``max_sample`` vectors but covers every vector. Each vector
    probes all inverted lists that could contain a neighbour. Distance table lookups prune most
    candidates, and the rest are verified in double precision, so the index affects speed but not
    recall. The default is about sqrt(n) lists, at most one per 8 sampled vectors. Identical vectors
    are searched once, and large lists are split into tiles of up to ``tile_size`` members and queries.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. Rows with a null id are not kept. Vectors of different lengths are
    never linked. Repeated rows count as ordinary duplicates, while rows that share only an id are
    searched and reported separately. Other columns are ignored. Empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    is_valid = (
        _is_valid_vector(col("embedding"))
        & col("label").isNotNull()
        & col("vec_id").isNotNull()
    )
    valid_df = embeddings_df.filter(is_valid).select(
        "vec_id",
        "label",
        size("embedding").alias("length"),
        col("embedding").alias("vector"),
    )
    distinct_df = materialize(
        valid_df.groupBy("label", "length", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    linked_df = distinct_df.withColumns(
        {"n_found": lit(0), "least_id": col("first_id")}
    )
    if n_vectors := distinct_df.count():
        scopes_df = materialize(
            distinct_df.groupBy("label", "length").agg(F.min("node").alias("scope"))
        )
        nodes_df = distinct_df.join(
            broadcast_if_small(scopes_df), ["label", "length"]
        ).select("node", "scope", "n_copies", "vector")
        n_lists = n_lists or max(1, min(math.isqrt(n_vectors), max_sample // 8))
        index = _train_index(distinct_df, n_lists, n_subspaces, max_sample)
        matches_df = _find_similar_vectors(nodes_df, index, threshold, tile_size)
        linked_df = join_lookup(
            distinct_df, _assign_components(distinct_df, matches_df), ["node"]
        )

    clustered_df = valid_df.join(materialize(linked_df), ["label", "vector"]).select(
        "vec_id",
        (col("n_copies") - 1 + zeroifnull("n_found")).alias("n_links"),
        coalesce("least_id", "first_id").alias("component_id"),
    )
    invalid_df = embeddings_df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return clustered_df.union(invalid_df).withColumn("kept", is_representative)
