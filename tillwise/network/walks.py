"""Compute PageRank centrality and reachability on the association network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from tillwise.errors import SettingError
from tillwise.network.links import is_path_doubling_cheap, compute_node_degrees
from tillwise.operators.frames import union_by_name
from tillwise.scratch import (
    materialize_with_count,
    apply_join_hint,
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)

CHECKPOINT_INTERVAL = 6


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each product's degrees and PageRank ``score``, with links weighted by lift.

    Teleportation is uniform, including from dangling nodes, so scores are proportional to the expected
    visits of random walks that start once at every product and continue with probability ``damping``.
    The length of the summed walks is doubled while that is cheap, then grows by a fixed stride until
    the residual probability mass is within ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise SettingError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    links, num_links = materialize_with_count(links.select("src", "dst", "lift"))
    nodes = materialize(compute_node_degrees(links))
    out_weights = links.groupBy("src").agg(F.sum("lift").alias("total"))
    transition_prob = damping * col("lift") / col("total")

    # Rows with a ``src`` are transitions over one stride. Rows with a null ``src`` hold the expected visits
    # of all walks during their first stride.
    is_transition = isnotnull("src")
    initial_visits = nodes.select(
        col("product_name").alias("dst"), lit(1.0).alias("weight")
    )
    walks = union_by_name(
        [
            links.join(out_weights, "src").select(
                "src", "dst", transition_prob.alias("weight")
            ),
            initial_visits,
        ]
    )
    stride_damping = damping
    while True:
        walks, metrics = materialize_with_metrics(
            walks, size=estimate_size_bytes(walks), moves=count_if(is_transition)
        )
        base_visits = walks.filter(~is_transition)
        transitions = apply_join_hint(walks.filter(is_transition), metrics["size"])
        residual = stride_damping if metrics["moves"] else 0.0
        if residual <= tolerance or not is_path_doubling_cheap(
            walks.filter(is_transition), metrics["moves"], num_links
        ):
            break
        walks = _sum_walk_weights(base_visits, _extend_walks(walks, transitions))
        stride_damping = stride_damping**2

    visits = base_visits
    while residual > tolerance:
        for _ in range(CHECKPOINT_INTERVAL):
            visits = _sum_walk_weights(base_visits, _extend_walks(visits, transitions))
            residual = residual * stride_damping
        visits = materialize(visits)

    total_visits = visits.agg(F.sum("weight")).first()[0] or 1.0
    scores = visits.select(
        col("dst").alias("product_name"), (col("weight") / total_visits).alias("score")
    )
    return nodes.join(scores, "product_name").select(
        "product_name", "in_degree", "out_degree", "score"
    )


def reach(links: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and maximum ``strength`` from each ``src`` to every other reachable ``dst``.

    A path's strength is the product of its confidences. Each iteration extends only the frontier (paths added
    or improved by the previous iteration): by all known paths while that is cheap, then by single links.
    """
    links = links.select(
        "src",
        "dst",
        lit(1).cast("long").alias("hops"),
        col("confidence").alias("strength"),
    )
    links, link_metrics = materialize_with_metrics(
        links, size=estimate_size_bytes(links), paths=count("*"), improved=count("*")
    )
    paths = links
    frontier = links
    metrics = link_metrics
    use_doubling = True
    while metrics["improved"]:
        use_doubling = use_doubling and is_path_doubling_cheap(
            paths, metrics["paths"], link_metrics["paths"]
        )
        extensions = (
            apply_join_hint(paths, metrics["size"])
            if use_doubling
            else apply_join_hint(links, link_metrics["size"])
        )
        extended_paths = (
            frontier.withColumnRenamed("dst", "via")
            .join(extensions.toDF("via", "dst", "more_hops", "factor"), "via")
            .filter(col("src") != col("dst"))
            .select(
                "src",
                "dst",
                (col("hops") + col("more_hops")).alias("hops"),
                (col("strength") * col("factor")).alias("strength"),
            )
        )
        merged = _merge_best_paths(paths, extended_paths)
        counts = {"paths": count("*"), "improved": count_if("improved")}
        merged, metrics = materialize_with_metrics(
            merged, size=estimate_size_bytes(merged), **counts
        )
        paths = merged.drop("improved")
        frontier = merged.filter("improved").drop("improved")
    return paths


def _extend_walks(walks: DataFrame, transitions: DataFrame) -> DataFrame:
    joined = walks.withColumnRenamed("dst", "via").join(
        transitions.toDF("via", "dst", "chance"), "via"
    )
    return joined.select("src", "dst", (col("weight") * col("chance")).alias("weight"))


def _sum_walk_weights(*walks: DataFrame) -> DataFrame:
    return (
        union_by_name(walks).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _merge_best_paths(known_paths: DataFrame, new_paths: DataFrame) -> DataFrame:
    known_paths = known_paths.withColumns(
        {"known_hops": col("hops"), "known_strength": col("strength")}
    )
    # Use a tolerance so that floating-point error from multiplication order does not count as an improvement.
    is_improved = (F.min("hops") < F.min("known_hops")) | (
        F.max("strength") > F.max("known_strength") * (1 + 1e-12)
    )
    return (
        union_by_name([known_paths, new_paths])
        .groupBy("src", "dst")
        .agg(
            F.min("hops").alias("hops"),
            F.max("strength").alias("strength"),
            coalesce(is_improved, lit(True)).alias("improved"),
        )
    )
