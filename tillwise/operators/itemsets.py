"""Mine frequent itemsets from materialized baskets. All three algorithms are exact and return the same result.

The default is based on the Partition algorithm of Savasere, Omiecinski and Navathe (VLDB 1995). Each task mines
its baskets in bounded chunks and reports the itemsets that meet the chunk's local minimum count (``floor``). An
unreported itemset occurs at most ``floor - 1`` times in that chunk, which is its error bound (``slack``). Therefore:

* if the total slack is below the global minimum count, every frequent itemset was reported by some chunk;
* an itemset reported by all chunks has an exact count, and one whose upper bound is below the minimum is pruned;
* the remaining candidates are recounted in a second pass.

Local minimums are well below a chunk's proportional share of the global one, so large datasets need no recount
and finish in one pass. Baskets are never shuffled by product, so best sellers do not cause skew.
"""

import logging
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.sets import set_size
from tillwise.kernels.itemsets import chunk_floor, chunk_report, iter_chunks
from tillwise.operators.baskets import explode_baskets, product_counts, restricted_to
from tillwise.operators.containment import ProductLookup, count_sets
from tillwise.operators.frames import evaluate_once, union_by_name
from tillwise.operators.pairs import count_frequent_pairs, count_within
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    spool,
)
from tillwise.thresholds import Thresholds

logger = logging.getLogger(__name__)

# Maximum chunk size, in bytes and as a rough count of typical baskets. Only low supports need chunks this large.
CHUNK_BYTES = 48 * 1024 * 1024
BASKETS_PER_CHUNK = 250_000

# Target expected count per chunk for an itemset at the minimum support. Larger chunks only use more memory.
AMPLE_COUNT_PER_CHUNK = 200

# Below this count per chunk, random noise would produce many false candidates, so fewer chunks are used instead.
MIN_COUNT_PER_CHUNK = 25

# A chunk aborts above this many itemsets. Mining falls back to level-wise search if the result could be incomplete.
MAX_SETS_PER_CHUNK = 400_000

# Approximate number of baskets per FP-Growth shard, which bounds the FP-tree size even for best sellers.
BASKETS_PER_SHARD = 2_000_000

_REPORT = "items array<string>, freq bigint, slack bigint"


def partitioned_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int, max_size: int | None = None
) -> DataFrame:
    """Mine all itemsets of up to ``max_size`` products that occur in at least ``min_count`` baskets.

    Returns:
        A materialized DataFrame of ``items``, ``num_items``, ``freq``, ``support`` and ``num_baskets``.
    """
    itemsets = chunked_itemsets(baskets, num_baskets, min_count, max_size)
    if itemsets is not None:
        logger.info("Mined %d baskets chunk by chunk", num_baskets)
        return itemsets
    logger.info(
        "Mining %d baskets level by level: chunks cannot vouch for a count of %d",
        num_baskets,
        min_count,
    )
    return levelwise_itemsets(baskets, num_baskets, min_count, max_size)


def chunked_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int, max_size: int | None
) -> DataFrame | None:
    """Mine frequent itemsets with the Partition algorithm only. Return None if completeness is not guaranteed."""
    max_tasks = max(1, min_count // MIN_COUNT_PER_CHUNK)
    if num_baskets > max_tasks * BASKETS_PER_CHUNK:
        return None
    target_chunk_baskets = AMPLE_COUNT_PER_CHUNK * num_baskets / min_count
    chunk_bytes = math.ceil(
        CHUNK_BYTES * min(1, target_chunk_baskets / BASKETS_PER_CHUNK)
    )

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks((batch["items"] for batch in batches), chunk_bytes):
            local_min_count = chunk_floor(
                len(chunk), num_baskets, min_count, MIN_COUNT_PER_CHUNK
            )
            yield from chunk_report(
                chunk, local_min_count, max_size, MAX_SETS_PER_CHUNK
            ).to_batches()

    coalesced = baskets.select("items").coalesce(
        max(1, min(max_tasks, baskets.rdd.getNumPartitions()))
    )
    counts, metrics = materialize_with_metrics(
        coalesced.mapInArrow(mine_partition, _REPORT)
        .groupBy(sort_array("items").alias("items"))
        .agg(F.sum("freq").alias("freq"), F.sum("slack").alias("slack")),
        # Every chunk reports the empty itemset, so its slack is the total across all chunks.
        slack=coalesce(F.max("slack"), lit(0)),
    )
    if metrics["slack"] >= min_count:
        return None

    max_undercount = metrics["slack"] - col("slack")
    itemsets = counts.filter(
        (size("items") > 0) & (col("freq") + max_undercount >= min_count)
    )
    to_recount = itemsets.filter(max_undercount > 0)
    if not to_recount.isEmpty():
        recounted = count_sets(baskets, to_recount).filter(col("freq") >= min_count)
        itemsets = materialize(
            union_by_name([itemsets.filter(max_undercount == 0), recounted])
        )
    return with_support(itemsets, lit(num_baskets))


def levelwise_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int, max_size: int | None = None
) -> DataFrame:
    """Mine frequent itemsets with one pass per itemset size (Apriori). Works for arbitrarily low support."""
    itemsets = _mine_levelwise(
        baskets, lambda counts: counts.filter(col("freq") >= min_count), None, max_size
    )
    return with_support(itemsets, lit(num_baskets))


def fp_growth_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int
) -> DataFrame:
    """Mine frequent itemsets with MLlib's FP-Growth.

    FP-trees of whole baskets grow with the input, and MLlib shuffles them node by node. Instead, MLlib is given each
    frequent product's conditional pattern base, pruned of products that cannot share a frequent itemset with it.
    These paths contain far more duplicates than baskets do, and a single fit mines them all.

    To bound tree size when duplicates are rare, paths are split into shards with disjoint item IDs. A frequent itemset
    meets its share of ``min_count`` in at least one shard, and candidates from any shard are recounted on all baskets.
    """
    products = materialize(product_counts(baskets, min_count))
    baskets = restricted_to(baskets.select("items"), products.select("product_name"))
    baskets, metrics = materialize_with_metrics(
        baskets, spool, longest=coalesce(F.max(size("items")), lit(0))
    )
    links = _build_links(
        count_frequent_pairs(baskets, min_count, metrics["longest"]), products
    )
    num_shards = max(
        1,
        min(
            math.ceil(num_baskets / BASKETS_PER_SHARD), min_count // MIN_COUNT_PER_CHUNK
        ),
    )
    itemsets = (
        _run_fp_growth(
            _build_pattern_bases(baskets, links, num_shards),
            math.ceil(min_count / num_shards),
        )
        .select(col("items").alias("path"), "freq", explode("items").alias("item"))
        .withColumn("link", expr(f"item div {num_shards}"))
        .join(links, "link")
        .groupBy("path", "freq", "product")
        .agg(collect_list("companion").alias("companions"))
        .select(
            sort_array(array_append("companions", col("product"))).alias("items"),
            "freq",
        )
    )
    if num_shards > 1:
        itemsets = count_sets(baskets, itemsets).filter(col("freq") >= min_count)
    singletons = products.select(array("product_name").alias("items"), "freq")
    return with_support(
        materialize(union_by_name([singletons, itemsets])), lit(num_baskets)
    )


def mine_itemsets_per_group(
    baskets: DataFrame, by: str, thresholds: Thresholds
) -> DataFrame:
    """Mine frequent itemsets for each non-null value of the ``by`` column, sharing two passes across all groups.

    Each group is split into chunks according to its size. An itemset that occurs in ``m`` of the group's baskets
    occurs at least ``m / num_chunks`` times in some chunk, which makes it a candidate for the second pass.
    """
    baskets = spool(
        baskets.select(by, xxhash64("transaction_id").alias("draw"), "items").dropna()
    )
    support_count = col("num_baskets") * lit(str(thresholds.min_support)).cast(
        "decimal(16, 15)"
    )
    groups = prepare_lookup_table(
        baskets.groupBy(by)
        .agg(count("*").alias("num_baskets"))
        .withColumn(
            "min_count",
            greatest(ceil(support_count).cast("long"), lit(thresholds.min_freq)),
        )
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return counts.join(groups, by).filter(col("freq") >= col("min_count"))

    def mine_chunk(key: tuple, chunk: pa.Table) -> pa.Table:
        return chunk_report(
            chunk["items"].combine_chunks(), key[0].as_py(), None, MAX_SETS_PER_CHUNK
        )

    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    target_chunks = greatest(
        lit(parallelism), ceil(col("num_baskets") / BASKETS_PER_CHUNK)
    )
    num_chunks = greatest(
        lit(1), least(target_chunks, floor(col("min_count") / MIN_COUNT_PER_CHUNK))
    )
    if thresholds.min_support * BASKETS_PER_CHUNK >= MIN_COUNT_PER_CHUNK:
        candidates, metrics = materialize_with_metrics(
            baskets.join(groups, by)
            .withColumns(
                {
                    "floor": ceil(col("min_count") / num_chunks),
                    "chunk": pmod("draw", num_chunks),
                }
            )
            .select("floor", "chunk", by, "items")
            .groupBy("floor", "chunk", by)
            .applyInArrow(mine_chunk, _REPORT)
            .withColumn("items", sort_array("items")),
            gave_up=count_if(isnull("freq")),
        )
        if not metrics["gave_up"]:
            return with_support(
                materialize(filter_frequent(count_sets(baskets, candidates, by))),
                col("num_baskets"),
                by,
            )
    logger.info(
        "Mining each %s level by level: chunks cannot vouch for its support", by
    )
    return with_support(
        _mine_levelwise(baskets, filter_frequent, by, None), col("num_baskets"), by
    )


def with_support(counts: DataFrame, num_baskets: Column, *group_cols: str) -> DataFrame:
    """Project ``items`` and ``freq`` to the itemset schema, adding ``num_items``, ``support`` and ``num_baskets``."""
    return counts.select(
        *group_cols,
        "items",
        set_size("items").alias("num_items"),
        "freq",
        (col("freq") / num_baskets).alias("support"),
        num_baskets.cast("long").alias("num_baskets"),
    )


def _build_links(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize each pair as its less frequent ``product``, more frequent ``companion`` and a unique ``link`` ID."""
    for side in ("a", "b"):
        pairs = pairs.join(
            products.toDF(f"product_{side}", f"freq_{side}"), f"product_{side}"
        )
    is_freq_ascending = col("freq_a") <= col("freq_b")
    return materialize(
        pairs.select(
            when(is_freq_ascending, col("product_a"))
            .otherwise(col("product_b"))
            .alias("product"),
            when(is_freq_ascending, col("product_b"))
            .otherwise(col("product_a"))
            .alias("companion"),
            monotonically_increasing_id().alias("link"),
        )
    )


def _build_pattern_bases(
    baskets: DataFrame, links: DataFrame, num_shards: int
) -> DataFrame:
    """Emit each product's links within each basket as ``items``, encoded as ``link * num_shards + shard``."""
    links_by_product = links.groupBy("product").agg(
        collect_list(struct("companion", "link")).alias("links")
    )
    basket_links = F.filter(
        "links", lambda entry: array_contains("items", entry.companion)
    )
    sharded = baskets.withColumn(
        "shard", pmod(xxhash64(monotonically_increasing_id()), lit(num_shards))
    )
    path = transform(basket_links, lambda entry: entry.link * num_shards + col("shard"))
    paths = (
        ProductLookup(links_by_product, "product")
        .join(sharded)
        .select(evaluate_once(path).alias("items"))
    )
    return paths.filter(size("items") > 0)


def _run_fp_growth(paths: DataFrame, min_count: int) -> DataFrame:
    paths, num_paths = materialize_with_count(paths, spool)
    # Subtract 0.5 so that floating-point error cannot shift the threshold when MLlib rounds it up.
    min_support = min(1.0, (min_count - 0.5) / max(num_paths, 1))
    num_partitions = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        num_paths // BASKETS_PER_SHARD,
    )
    # Persist to disk, or MLlib would cache the input on the heap as one object per item.
    paths.persist(StorageLevel.DISK_ONLY)
    try:
        itemsets = (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(paths)
            .freqItemsets
        )
        return materialize(itemsets.filter(col("freq") >= min_count))
    finally:
        paths.unpersist()


def _mine_levelwise(
    baskets: DataFrame,
    filter_frequent: Callable[[DataFrame], DataFrame],
    by: str | None,
    max_size: int | None,
) -> DataFrame:
    """Count products, then pairs of frequent products, then unions of frequent itemsets differing in the last item."""
    group_cols = [by] if by else []
    pair_cols = ["product_a", "product_b"]
    products = explode_baskets(baskets).groupBy(
        *group_cols, array("product_name").alias("items")
    )
    products = materialize(filter_frequent(products.agg(count("*").alias("freq"))))
    baskets = spool(
        restricted_to(
            baskets.select(*group_cols, "items"), products.select(col("items")[0])
        )
    )
    pairs, num_frequent = materialize_with_count(
        filter_frequent(count_within(baskets, group_cols))
    )
    levels = [products, pairs.withColumn("items", array(*pair_cols))]
    while num_frequent > 1 and len(levels) < (max_size or math.inf):
        prefix_groups = levels[-1].groupBy(
            F.slice("items", 1, len(levels) - 1).alias("prefix")
        )
        prefix_groups = prefix_groups.agg(
            sort_array(collect_set(element_at("items", -1))).alias("items")
        )
        extensions = count_within(prefix_groups, ["prefix"]).join(
            pairs, pair_cols, "semi"
        )
        candidates = extensions.select(
            concat("prefix", array(*pair_cols)).alias("items")
        )
        level, num_frequent = materialize_with_count(
            filter_frequent(count_sets(baskets, candidates, by))
        )
        levels.append(level)
    return materialize(union_by_name(levels[:max_size]).drop(*pair_cols))
