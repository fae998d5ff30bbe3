"""Compute co-purchase metrics for selected products or all product pairs, with no support threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from tillwise.functions.measures import round_for_comparison
from tillwise.functions.sets import to_sorted_set, set_size
from tillwise.operators.baskets import product_counts
from tillwise.operators.codes import encode
from tillwise.operators.containment import count_sets
from tillwise.operators.frames import add_swapped_rows, top_n
from tillwise.operators.pairs import count_frequent_pairs, count_within
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    spool,
)
from tillwise.thresholds import min_count_for_fraction


def build_pair_table(baskets: DataFrame, min_freq: int = 1) -> DataFrame:
    """Build a table of all product pairs that co-occur in at least ``min_freq`` baskets.

    Returns:
        ``product_a`` < ``product_b``, ``freq``, ``freq_a``, ``freq_b``, ``support``, ``lift`` and ``num_baskets``.
    """
    encoded = encode(baskets.select("items")).without_rare(min_freq)
    pairs = encoded.decode(
        count_frequent_pairs(encoded.baskets, min_freq, encoded.longest)
    )
    is_ordered = col("product_a") < col("product_b")
    return pairs.select(
        least("product_a", "product_b").alias("product_a"),
        greatest("product_a", "product_b").alias("product_b"),
        "freq",
        when(is_ordered, col("freq_a")).otherwise(col("freq_b")).alias("freq_a"),
        when(is_ordered, col("freq_b")).otherwise(col("freq_a")).alias("freq_b"),
        (col("freq") / encoded.num_baskets).alias("support"),
        (col("freq") * float(encoded.num_baskets) / _multiply_member_counts()).alias(
            "lift"
        ),
        lit(encoded.num_baskets).cast("long").alias("num_baskets"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row from ``build_pair_table`` as both (a, b) and (b, a)."""
    return add_swapped_rows(pairs, ("product_a", "product_b"), ("freq_a", "freq_b"))


def find_nearest_neighbours(
    baskets: DataFrame, limit: int = 10, min_shared: int = 2
) -> DataFrame:
    """Find each product's nearest neighbours by the cosine similarity of their basket sets."""
    neighbours = symmetrize_pairs(build_pair_table(baskets, min_shared)).select(
        col("product_a").alias("product_name"),
        col("product_b").alias("neighbour"),
        col("freq").alias("shared_baskets"),
        (col("freq") / sqrt(_multiply_member_counts())).alias("cosine"),
    )
    nearest = top_n(
        neighbours,
        limit,
        [round_for_comparison("cosine").desc(), "neighbour"],
        by=["product_name"],
    )
    return nearest.select(
        "product_name", "rank", "neighbour", "shared_baskets", "cosine"
    )


def find_substitutes(
    baskets: DataFrame,
    catalog: DataFrame,
    min_support: float = 0.005,
    max_lift: float = 0.5,
) -> DataFrame:
    """Find pairs of frequent products in the same category whose lift is at most ``max_lift``.

    The number of frequent products is at most the mean basket size divided by ``min_support``, regardless of
    data volume, which bounds the number of candidate pairs.
    """
    baskets, num_baskets = materialize_with_count(baskets.select("items"), spool)
    frequent_products = product_counts(
        baskets, min_count_for_fraction(num_baskets, min_support)
    )
    product_lookup = prepare_lookup_table(
        frequent_products.join(
            catalog.select("product_name", "category"), "product_name"
        )
    )
    category_products = product_lookup.groupBy("category").agg(
        sort_array(collect_list("product_name")).alias("items")
    )
    pairs = shared_baskets(
        count_within(category_products, by=["category"]).drop("freq"), baskets
    )
    return (
        with_member_counts(pairs, product_lookup)
        .withColumn("expected_baskets", _multiply_member_counts() / num_baskets)
        .filter(col("shared_baskets") <= max_lift * col("expected_baskets"))
        .select(
            "product_a", "product_b", "category", "shared_baskets", "expected_baskets"
        )
        .withColumn("lift", col("shared_baskets") / col("expected_baskets"))
    )


def measure_bundles(baskets: DataFrame, bundles: DataFrame) -> DataFrame:
    """Compute each proposed bundle's support, and its lift over independent purchases of its products.

    Measures are null for an empty bundle, and lift is null if any of the products never sold.
    """
    baskets, num_baskets = materialize_with_count(baskets.select("items"), spool)
    itemsets = bundles.select("bundle_id", to_sorted_set("products").alias("items"))
    singletons = itemsets.withColumn("items", explode("items")).withColumn(
        "items", array("items")
    )
    counts = prepare_lookup_table(count_sets(baskets, itemsets.unionByName(singletons)))
    freq = when(set_size("items") > 0, coalesce("freq", lit(0)))
    support = try_divide(freq, lit(num_baskets))
    # Sum in log space, because the product of many small supports underflows.
    log_expected_support = (
        singletons.join(counts, "items", "left")
        .groupBy("bundle_id")
        .agg(when(F.min(freq) > 0, F.sum(log(support))).alias("log_chance"))
    )
    lift = when(
        col("log_chance").isNotNull(),
        coalesce(exp(log(support) - col("log_chance")), lit(0.0)),
    )
    return (
        itemsets.join(counts, "items", "left")
        .join(log_expected_support, "bundle_id", "left")
        .select(
            "bundle_id",
            set_size("items").alias("num_items"),
            freq.alias("freq"),
            when(freq == 0, 0.0).otherwise(support).alias("support"),
            lift.alias("lift"),
        )
    )


def shared_baskets(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``shared_baskets`` to ``pairs``: the exact number of baskets containing both products, which may be 0."""
    pairs = materialize(pairs.withColumn("items", array("product_a", "product_b")))
    counts = count_sets(baskets, pairs).withColumnRenamed("freq", "shared_baskets")
    return pairs.join(counts, "items", "left").drop("items").fillna(0, "shared_baskets")


def with_member_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``freq_a`` and ``freq_b`` from a table of ``product_name`` and ``freq``."""
    for side in ("a", "b"):
        lookup = counts.select(
            col("product_name").alias(f"product_{side}"),
            col("freq").alias(f"freq_{side}"),
        )
        pairs = pairs.join(lookup, f"product_{side}")
    return pairs


def _multiply_member_counts() -> Column:
    # Cast to double: the product of two basket counts can overflow a bigint.
    return col("freq_a").cast("double") * col("freq_b")
