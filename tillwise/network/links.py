"""Build the links of the association network and compute node degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, least, posexplode

from tillwise.functions.measures import rule_measures
from tillwise.operators.copurchase import symmetrize_pairs, build_pair_table
from tillwise.operators.rules import filter_rules
from tillwise.thresholds import CROSS_SELL_MIN_CONFIDENCE, CROSS_SELL_MIN_LIFT

# Self-join a path table only if the output fits either the absolute row limit or the per-link row limit.
SMALL_JOIN_ROWS = 4_000_000
MAX_PATHS_PER_LINK = 64


def build_association_links(
    baskets: DataFrame,
    min_shared: int = 3,
    min_confidence: float = CROSS_SELL_MIN_CONFIDENCE,
    min_lift: float = CROSS_SELL_MIN_LIFT,
) -> DataFrame:
    """Return ``src``, ``dst``, ``shared``, ``confidence`` and ``lift`` of single-product rules meeting the thresholds.

    No relative support threshold is applied, so rare rules are included.
    """
    measures = rule_measures("freq", "freq_a", "freq_b")
    pairs = build_pair_table(baskets, min_shared).filter(
        col("freq") / least("freq_a", "freq_b") >= min_confidence
    )
    links = symmetrize_pairs(pairs).withColumns(measures)
    return filter_rules(links, min_confidence=min_confidence, min_lift=min_lift).select(
        col("product_a").alias("src"),
        col("product_b").alias("dst"),
        col("freq").alias("shared"),
        "confidence",
        "lift",
    )


def compute_node_degrees(links: DataFrame) -> DataFrame:
    """Return ``product_name``, ``out_degree`` and ``in_degree`` for every product that appears in a link."""
    return (
        links.select(posexplode(array("src", "dst")).alias("end", "product_name"))
        .groupBy("product_name")
        .agg(
            count_if(col("end") == 0).alias("out_degree"),
            count_if(col("end") == 1).alias("in_degree"),
        )
    )


def is_path_doubling_cheap(paths: DataFrame, num_paths: int, num_links: int) -> bool:
    """Check whether self-joining ``paths`` on ``dst = src`` stays within the row limit, using only node degrees.

    Path doubling covers ``n`` hops in ``log n`` joins, but in a densely connected graph it yields all product pairs.
    """
    max_rows = max(SMALL_JOIN_ROWS, MAX_PATHS_PER_LINK * num_links)
    if num_paths**2 <= max_rows:
        return True
    num_join_rows = (
        compute_node_degrees(paths)
        .agg(F.sum(col("in_degree").cast("double") * col("out_degree")))
        .first()[0]
    )
    return (num_join_rows or 0) <= max_rows
