"""Entry points for mining frequent itemsets and association rules from baskets."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
)

from tillwise.errors import SettingError
from tillwise.operators.itemsets import (
    fp_growth_itemsets,
    levelwise_itemsets,
    partitioned_itemsets,
    with_support,
)
from tillwise.operators.rules import derive_rules
from tillwise.scratch import materialize_with_count, materialize_with_metrics, spool
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

ALGORITHMS = {
    "partitioned": partitioned_itemsets,
    "levelwise": levelwise_itemsets,
    "fp-growth": fp_growth_itemsets,
}
DEFAULT_ALGORITHM = "partitioned"


@dataclass(frozen=True)
class Patterns:
    """Mining results. Baskets and itemsets are materialized; rules are derived lazily from itemsets by two joins."""

    baskets: DataFrame
    num_baskets: int
    itemsets: DataFrame
    rules: DataFrame
    thresholds: Thresholds
    algorithm: str
    fit_seconds: float


def mine(
    baskets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    algorithm: str = DEFAULT_ALGORITHM,
    num_baskets: int | None = None,
) -> Patterns:
    """Mine all frequent itemsets and association rules. All ``ALGORITHMS`` are exact and return the same results.

    Args:
        baskets: one row per basket, with non-empty, sorted and distinct ``items``.
        num_baskets: the row count of ``baskets``, if already materialized. If omitted, they are materialized
            and counted first.
    """
    if algorithm not in ALGORITHMS:
        raise SettingError(
            f"algorithm is {algorithm!r}, but must be one of {', '.join(ALGORITHMS)}"
        )
    if num_baskets is None:
        baskets, num_baskets = materialize_with_count(baskets, spool)
    start_time = time.perf_counter()
    itemsets = ALGORITHMS[algorithm](
        baskets, num_baskets, thresholds.min_count(num_baskets)
    )
    fit_seconds = time.perf_counter() - start_time
    rules = derive_rules(itemsets, thresholds.min_confidence)
    return Patterns(
        baskets, num_baskets, itemsets, rules, thresholds, algorithm, fit_seconds
    )


def mine_products(
    baskets: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the frequent single-product itemsets, without running an itemset search or materializing baskets."""
    counts, metrics = materialize_with_metrics(
        baskets.select(posexplode_outer("items").alias("position", "product_name"))
        .groupBy("product_name")
        .agg(
            count("*").alias("freq"),
            count_if(col("position") == 0).alias("comes_first"),
        ),
        baskets=coalesce(F.sum("comes_first"), lit(0)),
    )
    frequent_products = counts.filter(
        col("freq") >= thresholds.min_count(metrics["baskets"])
    )
    return with_support(
        frequent_products.withColumn("items", array("product_name")),
        lit(metrics["baskets"]),
    )
