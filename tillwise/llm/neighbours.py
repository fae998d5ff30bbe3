"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

Each vector is assigned to a leaf. Adjacent leaves are packed into fixed-size shards, and an oversized leaf is split
across several. Queries are routed in blocks to the shards that contain the leaves they visit.
"""

import itertools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillwise.errors import SettingError
from tillwise.llm.columns import make_batch_udf, map_batches
from tillwise.llm.kmeans_tree import KMeansTree, l2_normalize
from tillwise.llm.words import sizes_to_offsets, concat_ranges
from tillwise.operators.frames import top_n
from tillwise.scratch import prepare_lookup_table, spool
from tillwise.sources.tables import inline_table

# Approximate number of indexed vectors and queries that a task processes at a time.
SHARD_ROWS = 4096
BLOCK_QUERIES = 1024

# Score tolerance, well above the rounding error of single-precision scores.
_ROUNDING = 1e-6
_FOUND = "query_id bigint, vec_id bigint, score double, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``rows`` has ``id``, ``vector``, ``leaf`` and ``shard``; ``bounds[i]`` is node ``i``'s offset."""

    tree: KMeansTree
    bounds: np.ndarray
    shard_rows: int
    rows: DataFrame


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall against brute-force search."""

    num_visits: int
    recall: float


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    branching: int = 32,
    leaf_size: int = 16,
    max_sample: int = 32_768,
) -> VectorIndex:
    """Index all rows in a k-means tree fitted on up to ``max_sample`` rows, with about ``leaf_size`` samples per leaf.

    Rows are dropped if the id is null, or the vector is null, all zeros, contains a null or non-finite value, or
    differs from the most common dimension. Rows are deduplicated by id, keeping the smallest vector in sort order.
    """
    if branching < 2 or leaf_size < 1 or max_sample < 1:
        raise SettingError(
            "a tree needs a branching of 2 or more, and a positive leaf size and sample"
        )
    rows = spool(_prepare_vectors(df, id_col, vector_col))
    dim_counts = rows.groupBy(size("vector").alias("size")).count()
    dim, num_rows = dim_counts.orderBy(desc("count"), "size").first() or (0, 0)
    rows = rows.filter(size("vector") == dim)
    # Downsample first, since a plain limit would take max_sample rows from every partition.
    downsampled = rows.filter(pmod(xxhash64("id"), lit(max(num_rows, 1))) < max_sample)
    sample = downsampled.orderBy(xxhash64("id")).limit(max_sample).toArrow()["vector"]
    tree = KMeansTree.fit(
        (
            l2_normalize(_to_scaled_matrix(sample))
            if len(sample)
            else np.ones((1, dim or 1))
        ),
        branching,
        leaf_size,
    )

    assign_leaf = make_batch_udf(
        lambda vectors: pa.array(tree.leaves_of(_to_scaled_matrix(vectors))), "int"
    )
    rows = rows.withColumn("leaf", assign_leaf("vector"))
    counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.children), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    offsets = sizes_to_offsets(sizes)
    layout = zip(range(len(sizes)), offsets.tolist(), sizes.tolist(), strict=False)
    layout = inline_table(
        df.sparkSession, "leaf int, first bigint, size bigint", layout
    )
    shard = floor(
        (col("first") + pmod(xxhash64("id"), col("size"))) / SHARD_ROWS
    ).alias("shard")
    rows = rows.join(broadcast(layout), "leaf").select("id", "vector", "leaf", shard)
    return VectorIndex(tree, offsets, SHARD_ROWS, spool(rows))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_probes: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Calibration:
    """Increase the leaves visited until a hash-based sample of up to ``max_probes`` queries reaches the target recall.

    The sample's recall must meet the target with a margin of two standard errors, so it generalizes to other queries.
    """
    if not 0 < target_recall <= 1:
        raise SettingError(
            f"the target recall must be above 0 and at most 1, not {target_recall}"
        )
    num_nodes = len(index.tree.children)
    probes = spool(
        _prepare_queries(index, queries, id_col, vector_col)
        .orderBy(xxhash64("id", "id"))
        .limit(max_probes)
    )
    ground_truth = (
        _search_index(index, probes, k, num_nodes)
        .groupBy(col("query_id").alias("id"))
        .agg(collect_list("leaf"))
    )
    required_visits = []
    for _, vector, leaves in probes.join(ground_truth, "id").collect():
        visit_order = index.tree.best_bins(
            _to_scaled_matrix(pa.array([vector]))[0], num_nodes
        )
        required_visits.append(
            np.array([visit_order.index(leaf) + 1 for leaf in leaves])
        )
    num_visits = 1
    while True:
        recalls = np.array(
            [np.mean(visits <= num_visits) for visits in required_visits] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / len(recalls) ** 0.5 >= target_recall:
            return Calibration(num_visits, float(recalls.mean()))
        num_visits += 1 + num_visits // 10


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_visits: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query among the leaves it visits.

    The result has ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double
    precision. Ties are broken by the smaller id, and self-matches are excluded. A query visits more than
    ``num_visits`` leaves if those contain too few rows, so it gets ``k`` results unless the index has fewer.
    Queries are filtered and deduplicated as in ``build_index``. Other columns are ignored.
    """
    neighbours = _search_index(
        index, _prepare_queries(index, queries, id_col, vector_col), k, num_visits
    )
    return neighbours.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_valid = (
        col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", lambda value: value != 0)
    )
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _prepare_queries(
    index: VectorIndex, queries: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return _prepare_vectors(queries, id_col, vector_col).filter(
        size("vector") == index.tree.centres.shape[1]
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to keep squares in range and cosines exact."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, num_visits: int
) -> DataFrame:
    if k < 1:
        raise SettingError(f"ask for at least one neighbour, not {k}")
    routed = spool(_route_queries(index, queries, k, num_visits))
    block_counts = prepare_lookup_table(
        routed.groupBy("shard").agg(ceil(count("*") / BLOCK_QUERIES).alias("blocks"))
    )
    routed = routed.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("id"), col("blocks"))
    )
    rows = index.rows.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = routed.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block"))
    candidates = cogrouped.applyInArrow(
        lambda query_block, shard: _scan_shard(query_block, shard, k), _FOUND
    )
    return top_n(candidates, k, [desc("score"), "vec_id"], by=["query_id"])


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, num_visits: int
) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``leaves`` to visit in that shard."""
    tree, sizes = index.tree, np.diff(index.bounds)
    first_shard = index.bounds[:-1] // index.shard_rows
    num_shards = ((index.bounds[1:] - 1) // index.shard_rows - first_shard + 1) * (
        sizes > 0
    )

    def route_batch(batch: pa.RecordBatch):
        for row_idx, vector in enumerate(_to_scaled_matrix(batch["vector"])):
            leaves = tree.best_bins(vector, num_visits)
            while sizes[leaves].sum() < min(k + 1, sizes.sum()):
                leaves = tree.best_bins(vector, 2 * len(leaves) + 1)
            leaves = np.sort(leaves).astype(np.int32)
            shards, counts = np.unique(
                concat_ranges(first_shard[leaves], num_shards[leaves]),
                return_counts=True,
            )
            shard_leaves = pa.ListArray.from_arrays(
                sizes_to_offsets(counts).astype(np.int32),
                np.repeat(leaves, num_shards[leaves]),
            )
            replicated = batch.take(np.full(len(shards), row_idx))
            yield replicated.append_column("shard", pa.array(shards)).append_column(
                "leaves", shard_leaves
            )

    vector_type = queries.schema["vector"].dataType.simpleString()
    # Fix the partition count, since AQE would coalesce partitions that are small in bytes but expensive to process.
    queries = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return map_batches(
        queries,
        route_batch,
        f"id bigint, vector {vector_type}, shard bigint, leaves array<int>",
    )


def _scan_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in its leaves. Candidates are rescored row by row so equal vectors tie."""
    results = []
    if query_block.num_rows and shard.num_rows:
        ids = shard["id"].to_numpy()
        leaf_ids = shard["leaf"].to_numpy()
        vectors = _to_scaled_matrix(shard["vector"])
        query_ids = query_block["id"].to_numpy()
        queries = _to_scaled_matrix(query_block["vector"])
        approx_scores = _approximate_scores(
            l2_normalize(queries),
            query_block["leaves"].combine_chunks(),
            l2_normalize(vectors),
            leaf_ids,
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        for query_id, query, query_scores in zip(
            query_ids, queries, approx_scores, strict=True
        ):
            rows = np.flatnonzero(
                query_scores > np.sort(query_scores)[-k:][0] - _ROUNDING
            )
            exact_scores = (vectors[rows] * query).sum(axis=1) / (
                _l2_norms(vectors[rows]) * _l2_norms(query)
            )
            top_k = np.lexsort((ids[rows], -exact_scores))[:k]
            results += zip(
                itertools.repeat(query_id),
                ids[rows[top_k]],
                exact_scores[top_k],
                leaf_ids[rows[top_k]],
            )
    results = np.array(
        results,
        [
            ("query_id", np.int64),
            ("vec_id", np.int64),
            ("score", np.float64),
            ("leaf", np.int32),
        ],
    )
    return pa.table({name: results[name].copy() for name in results.dtype.names})


def _approximate_scores(
    queries: np.ndarray,
    query_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaf_ids: np.ndarray,
) -> np.ndarray:
    """Compute float32 scores with one matrix product per leaf. Rows outside a query's leaves score ``-inf``."""
    scores = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    query_idx = query_leaves.value_parent_indices().to_numpy()
    visited_leaves = query_leaves.flatten().to_numpy()
    leaf_order = np.argsort(visited_leaves)
    leaves, starts = np.unique(visited_leaves[leaf_order], return_index=True)
    for leaf, query_rows in zip(
        leaves, np.split(query_idx[leaf_order], starts[1:]), strict=True
    ):
        vector_rows = np.flatnonzero(leaf_ids == leaf)
        scores[np.ix_(query_rows, vector_rows)] = (
            queries[query_rows] @ vectors[vector_rows].T
        )
    return scores


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
