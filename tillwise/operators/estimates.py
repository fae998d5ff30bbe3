"""Compute fast, deterministic approximations with known error bounds from sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillwise.functions import utc
from tillwise.functions.sets import set_size
from tillwise.functions.validity import is_valid_line
from tillwise.operators.baskets import explode_baskets, basket_value
from tillwise.operators.copurchase import shared_baskets, with_member_counts
from tillwise.operators.pairs import count_cross_pairs, count_within
from tillwise.scratch import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
)

# Maps each distinct-count metric to its source column.
SKETCH_COLUMNS = {
    "transactions": "transaction_id",
    "customers": "customer_id",
    "products": "product_name",
}

# A theta sketch of 2**14 hashes is exact up to that many values and has a 0.8% standard error beyond.
SKETCH_BITS = 14

# At this sample size, an error of 0.003 at a support of 0.03, or a 10% relative error at any higher support,
# is at least six standard deviations.
SAMPLE_BASKETS = 120_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# MinHash buckets with more products than this use exact prefix filtering instead of generating all pairs.
CROWDED_BUCKET = 16

_PAIR_KEY = ("product_a", "product_b")


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Count valid lines and build mergeable distinct-count sketches per UTC month (``none`` if no timestamp)."""
    period = coalesce(
        substring_index(utc.day("timestamp").cast("string"), "-", 2), lit("none")
    )
    # Values are hashed first because a sketch would skip an empty string, which counts as a value here.
    sketches = (
        theta_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS).alias(
            name
        )
        for name, column in SKETCH_COLUMNS.items()
    )
    return (
        lines.filter(is_valid_line())
        .groupBy(period.alias("period"))
        .agg(count("*").alias("num_lines"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each period, and for period ``all`` by merging the sketches."""
    overall = sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("num_lines"), lit(0)).alias("num_lines"),
        *(theta_union_agg(name, SKETCH_BITS).alias(name) for name in SKETCH_COLUMNS),
    )
    return sketches.unionByName(overall).withColumns(
        {name: theta_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def estimate_monthly_basket_quantiles(
    baskets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly size and value quantiles of valued baskets, using mergeable per-task summaries."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        baskets.filter(col("sold_at").isNotNull())
        .groupBy(utc.month_start("sold_at").alias("month_start"))
        .agg(
            count("*").alias("baskets"),
            percentile_approx(
                set_size("items"), probabilities, QUANTILE_ACCURACY
            ).alias("size_quantile"),
            percentile_approx(basket_value(), probabilities, QUANTILE_ACCURACY).alias(
                "value_quantile"
            ),
        )
        .withColumn("percent", lit(list(percentiles)).cast("array<long>"))
        .select(
            "month_start",
            "baskets",
            inline(arrays_zip("percent", "size_quantile", "value_quantile")),
        )
        .select("month_start", "percent", "baskets", "size_quantile", "value_quantile")
    )


def sample_transactions(
    lines: DataFrame, size: int = SAMPLE_BASKETS, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` transactions, or all of them if there are no more, and return their valid lines.

    Sampling by a hash of the transaction id keeps baskets intact and drops unsampled lines before any shuffle.
    """
    valid_lines = lines.filter(is_valid_line())
    num_transactions = valid_lines.agg(approx_count_distinct("transaction_id")).first()[
        0
    ]
    if num_transactions <= size:
        return valid_lines
    normalized_hash = xxhash64("transaction_id", lit(seed)) / 2.0**64 + 0.5
    return valid_lines.filter(normalized_hash < size / num_transactions)


def find_similar_pairs(
    baskets: DataFrame, min_similarity: float = 0.4, min_freq: int = 5, bands: int = 40
) -> DataFrame:
    """Find product pairs whose basket sets have a Jaccard similarity of at least ``min_similarity``, by MinHash LSH.

    Two products become a candidate if they match on both min-hashes of a band, and only candidates are
    counted. Similarities are exact, but a pair is missed with probability ``(1 - s**2) ** bands``:
    one in a thousand at the defaults.

    Very long baskets create oversized buckets of otherwise dissimilar products. Candidates from those buckets are
    pruned by prefix filtering, which introduces no false negatives.
    """
    baskets = spool(baskets.select(xxhash64("transaction_id").alias("basket"), "items"))
    min_hash = "min(xxhash64({}, basket))".format
    band_keys = (
        expr(f"xxhash64({min_hash(2 * band)}, {min_hash(2 * band + 1)})")
        for band in range(bands)
    )
    products = materialize(
        explode_baskets(baskets)
        .groupBy("product_name")
        .agg(count("*").alias("freq"), array(*band_keys).alias("buckets"))
        .filter(col("freq") >= min_freq)
    )
    is_oversized = F.size("items") > CROWDED_BUCKET
    buckets, metrics = materialize_with_metrics(
        products.select("product_name", posexplode("buckets").alias("band", "bucket"))
        .groupBy("band", "bucket")
        .agg(sort_array(collect_list("product_name")).alias("items"))
        .filter(F.size("items") > 1),
        crowded=count_if(is_oversized),
    )
    # Relax the threshold slightly so floating-point rounding cannot drop a pair exactly on the boundary.
    relaxed_threshold = min_similarity * (1 - 1e-9)
    candidates = count_within(
        buckets.filter(~is_oversized), longest=CROWDED_BUCKET
    ).drop("freq")
    if metrics["crowded"]:
        oversized_bucket_products = products.drop("buckets").join(
            explode_baskets(buckets.filter(is_oversized)), "product_name", "semi"
        )
        other_candidates = candidates.join(
            with_member_counts(candidates, oversized_bucket_products),
            list(_PAIR_KEY),
            "anti",
        )
        candidates = other_candidates.union(
            _prefix_filter_pairs(baskets, oversized_bucket_products, relaxed_threshold)
        )
    passes_size_filter = least("freq_a", "freq_b") >= relaxed_threshold * greatest(
        "freq_a", "freq_b"
    )
    pairs = shared_baskets(
        with_member_counts(candidates, products).filter(passes_size_filter), baskets
    )
    similarity = col("shared_baskets") / (
        col("freq_a") + col("freq_b") - col("shared_baskets")
    )
    similar_pairs = pairs.filter(similarity >= min_similarity)
    return similar_pairs.select(
        "product_a", "product_b", similarity.alias("est_similarity")
    )


def _prefix_filter_pairs(
    baskets: DataFrame, products: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate pairs of ``products`` whose prefixes overlap, with baskets ordered by ascending size.

    From their shortest shared basket on, both must have a fraction ``s = min_similarity`` of their baskets remaining,
    and the less frequent one ``2s / (1 + s)``: the prefix and positional filters of Xiao et al. (WWW 2008).
    """
    basket_items = explode_baskets(baskets.withColumn("size", F.size("items"))).join(
        prepare_lookup_table(products), "product_name"
    )
    remaining_fraction = F.sum("count").over(
        Window.partitionBy("product_name").orderBy(desc("size"))
    ) / col("freq")
    size_counts = (
        basket_items.groupBy("product_name", "freq", "size")
        .count()
        .withColumn("left_over", remaining_fraction)
    )
    min_fractions = {
        "left": 2 * min_similarity / (1 + min_similarity),
        "right": min_similarity,
    }
    max_sizes = (
        F.max(when(col("left_over") >= fraction, col("size"))).alias(side)
        for side, fraction in min_fractions.items()
    )
    prefix_items = (
        collect_list(when(col("size") <= col(side), col("product_name")))
        for side in min_fractions
    )
    basket_items = basket_items.join(
        prepare_lookup_table(size_counts.groupBy("product_name").agg(*max_sizes)),
        "product_name",
    )
    pairs = count_cross_pairs(
        spool(
            basket_items.groupBy("basket")
            .agg(*prefix_items)
            .toDF("basket", *min_fractions)
        )
    )
    ordered_pairs = pairs.filter("product_a != product_b").select(
        least(*_PAIR_KEY), greatest(*_PAIR_KEY)
    )
    return ordered_pairs.toDF(*_PAIR_KEY).distinct()
