"""Partition the network into families and communities without collecting adjacency lists.

Edges are spooled between iterations. A checkpoint would retain the plan's size estimate, which each iteration's
self-joins raise to a higher power, until Spark spends minutes just multiplying the estimates.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillwise.kernels.modularity import find_best_partition
from tillwise.operators.frames import add_swapped_rows
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
)

# Maximum number of nodes (products or merged groups) in a connected component refined by a single task.
PIECE_NODES = 400

# An iteration has stalled if less than this fraction of the communities that could gain from a merge get one.
STALLED_SHARE = 0.1
NEAR_TIE = 0.9


def families(links: DataFrame) -> DataFrame:
    """Return ``product_name``, ``family`` (smallest member name) and ``family_size`` for mutually linked products."""
    mutual_edges = _to_undirected(links).filter(col("directions") == 2)
    members = materialize(
        connected_components(mutual_edges.select("src", "dst")).toDF(
            "product_name", "family"
        )
    )
    sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return members.join(sizes, "family").select("product_name", "family", "family_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, labelled by the smallest member. Edges must not be self-loops.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). They rewire every
    component into a star around its smallest node in a polylogarithmic number of iterations, even
    for a long chain. Every edge is kept oriented so that ``src`` is greater than ``dst``.
    """
    edges = spool(
        edges.select(
            greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
        )
    )
    while True:
        neighbours = add_swapped_rows(edges, ("src", "dst"))
        nodes, metrics = materialize_with_metrics(
            neighbours.groupBy(col("src").alias("node")).agg(
                F.min(least("src", "dst")).alias("component"),
                count("*").alias("degree"),
            ),
            unsettled=count_if((col("component") < col("node")) & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")
        large_star = edges.join(nodes, col("dst") == col("node")).select(
            "src", col("component").alias("dst")
        )
        min_neighbours = large_star.groupBy("src").agg(F.min("dst").alias("smallest"))
        new_src = when(col("dst") == col("smallest"), col("src")).otherwise(col("dst"))
        small_star = large_star.join(min_neighbours, "src").select(
            new_src.alias("src"), col("smallest").alias("dst")
        )
        edges = spool(small_star.distinct())


def communities(
    links: DataFrame, min_gain: float = 0.001, min_total_gain: float = 0.01
) -> DataFrame:
    """Detect communities by modularity optimization.

    Returns ``product_name``, ``weighted_degree`` and ``community`` (the smallest member name).

    Connected components are independent. Large components are coarsened first: in each iteration, every node
    selects the neighbour with the highest size-normalized modularity gain (the significance order of Noack and
    Rotta, 2009), and merges into it if that neighbour has a higher weighted degree, is not moving itself and still
    gains from the merge. Coarsening stops when the component has at most ``PIECE_NODES`` nodes, or when no merge gains
    more than ``min_gain`` and the best gains of all nodes sum to no more than ``min_total_gain``.

    Each small component is then refined within a single task, which moves nodes and whole communities to increase
    modularity, tries several initializations, and splits any disconnected community.
    """
    undirected, graph_metrics = materialize_with_metrics(
        _to_undirected(links), spool, volume=coalesce(2 * F.sum("weight"), lit(1))
    )
    volume = graph_metrics["volume"]
    edges = add_swapped_rows(undirected.select("src", "dst", "weight"), ("src", "dst"))
    members = _weighted_degrees(edges, "product_name", "weighted_degree").withColumn(
        "label", col("product_name")
    )
    edges = spool(
        edges.join(connected_components(undirected).toDF("src", "piece"), "src")
    )
    is_large = col("nodes") > PIECE_NODES
    exceeds_min_gain = (F.max("gain") > min_gain) | (F.sum("gain") > min_total_gain)
    for step in itertools.count():
        components = edges.groupBy("piece").agg(count_distinct("src").alias("nodes"))
        components, component_metrics = materialize_with_metrics(
            components, spool, large=count_if(is_large)
        )
        if not component_metrics["large"]:
            break
        choices = _find_merge_candidates(
            edges.join(components.filter(is_large), "piece", "semi"), volume
        )
        choices, merge_metrics = materialize_with_metrics(
            choices, count=count("*"), is_worthwhile=exceeds_min_gain
        )
        if not merge_metrics["is_worthwhile"]:
            break
        moves = prepare_lookup_table(
            _accept_merges(
                _moves(choices, merge_metrics["count"], step), choices, volume
            )
        )
        members = materialize(_relabel(members, "label", moves))
        merged = _relabel(_relabel(edges, "src", moves), "dst", moves)
        edges = spool(
            merged.groupBy("piece", "src", "dst").agg(F.sum("weight").alias("weight"))
        )

    def refine_component(component: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [component["src"].to_numpy(), component["dst"].to_numpy()],
            return_inverse=True,
        )
        adjacency = np.zeros((len(nodes), len(nodes)))
        adjacency[tuple(endpoints.reshape(2, -1))] = component["weight"].to_numpy()
        return pa.table(
            {"src": nodes, "partner": nodes[find_best_partition(adjacency, volume)]}
        )

    small_components = edges.join(
        components.filter(~is_large), "piece", "semi"
    ).groupBy("piece")
    members = materialize(
        _relabel(
            members,
            "label",
            small_components.applyInArrow(
                refine_component, "src string, partner string"
            ),
        )
    )
    community_names = members.groupBy("label").agg(
        F.min("product_name").alias("community")
    )
    return members.join(community_names, "label").select(
        "product_name", "weighted_degree", "community"
    )


def _to_undirected(links: DataFrame) -> DataFrame:
    return links.groupBy(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).agg(F.max("shared").alias("weight"), count("*").alias("directions"))


def _weighted_degrees(edges: DataFrame, node_col: str, degree_col: str) -> DataFrame:
    return edges.groupBy(col("src").alias(node_col)).agg(
        F.sum("weight").alias(degree_col)
    )


def _find_merge_candidates(edges: DataFrame, volume: int) -> DataFrame:
    """Find the preferred ``partner`` of each community that would gain modularity from a merge.

    ``liking`` is the significance score of that merge, and ``gain`` is the maximum gain over all neighbours.
    """
    expected_share = (col("src_degree") / volume) * (col("dst_degree") / volume)
    gain = 2 * (col("weight") / volume - expected_share)
    # Break ties by hash. By name, a uniformly weighted chain would all point one way and merge one edge at a time.
    src_key, dst_key = (
        struct(
            col(f"{side}_degree").alias("degree"),
            xxhash64(side).alias("draw"),
            col(side).alias("name"),
        )
        for side in ("src", "dst")
    )
    fields = [
        col("dst").alias("partner"),
        (dst_key > src_key).alias("is_heavier"),
        "weight",
        "src_degree",
        "dst_degree",
    ]
    best_candidate = F.max(
        struct(
            (gain / sqrt(expected_share)).alias("liking"),
            xxhash64("dst").alias("draw"),
            *fields,
        )
    )
    return (
        edges.filter(col("src") != col("dst"))
        .join(_weighted_degrees(edges, "src", "src_degree"), "src")
        .join(_weighted_degrees(edges, "dst", "dst_degree"), "dst")
        .filter(gain > 0)
        .groupBy("src")
        .agg(best_candidate.alias("preferred"), F.max(gain).alias("gain"))
        .select("src", "preferred.*", "gain")
    )


def _moves(choices: DataFrame, num_choices: int, step: int) -> DataFrame:
    """Return this iteration's proposed merges as ``src`` and ``partner``. A merge target is never also a source.

    In a chain where each node prefers the next, only the last would merge. If that stalls the iteration, the
    unmatched nodes are split into sources and targets by hash, and paired wherever the merge scores nearly as
    high as the target's own best candidate.
    """
    proposals = choices.filter("is_heavier").select("src", "partner")
    moves, num_moves = materialize_with_count(
        proposals.join(proposals.select(col("src").alias("partner")), "partner", "anti")
    )
    if num_moves >= STALLED_SHARE * num_choices:
        return moves
    unmatched = choices.join(
        moves.select(explode(array("src", "partner")).alias("src")), "src", "anti"
    )
    is_source = xxhash64("src", lit(step)) > 0
    targets = unmatched.filter(~is_source).select(
        col("src").alias("partner"), col("liking").alias("own_liking")
    )
    paired = (
        unmatched.filter(is_source)
        .join(targets, "partner")
        .filter(col("liking") >= NEAR_TIE * col("own_liking"))
    )
    return moves.unionByName(paired.select("src", "partner"))


def _accept_merges(moves: DataFrame, choices: DataFrame, volume: int) -> DataFrame:
    """Keep the merges that still gain modularity given the target's cumulative degree.

    Each target's sources are evaluated in descending order of the share of their degree that links to it.
    """
    weight_share = col("weight") / col("src_degree")
    merge_window = Window.partitionBy("partner").orderBy(weight_share.desc(), "src")
    cumulative_degree = (
        col("dst_degree") + F.sum("src_degree").over(merge_window) - col("src_degree")
    )
    candidates = choices.join(moves, "src", "semi").withColumn(
        "gains", weight_share >= cumulative_degree / volume
    )
    return candidates.filter("gains").select("src", "partner")


def _relabel(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    joined = df.join(moves.withColumnRenamed("src", column), column, "left")
    return joined.withColumn(column, coalesce("partner", column)).drop("partner")
