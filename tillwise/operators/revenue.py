"""High-utility itemset mining: find itemsets that reach a given share of total revenue, even if they are infrequent.

Unlike support, revenue is not anti-monotone, so it cannot be used for pruning. The search instead uses two upper
bounds, the local and sub-tree utilities of Zida et al. (EFIM, 2015). Products have a fixed order, and itemsets are
extended only with later products. Both bounds are summed over the baskets that contain the itemset:

* ``outlook`` (sub-tree utility) is the revenue of the itemset plus that of all later products. If it is below the
  threshold, the itemset is not extended.
* ``ceiling`` (local utility) is the ``outlook`` of the prefix, the itemset without its last product. If it is below
  the threshold, that product is pruned from all extensions of the prefix.

Each pass adds one product and reads the projected baskets, or *branches*, from the previous pass. A branch holds the
candidate extensions (``options``) of one itemset in one basket. Each candidate stores the resulting itemset's ID in
``set``. Branches are pruned within their partitions; only partial aggregates are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.errors import SettingError
from tillwise.functions.sets import set_size
from tillwise.kernels.branches import Pruner
from tillwise.operators.baskets import basket_value
from tillwise.operators.frames import (
    repartition_by_row_count,
    with_row_number,
    scan_with_blocks,
    union_by_name,
)
from tillwise.operators.pairs import count_frequent_pairs, explode_cross_pairs
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize_with_metrics,
    spool,
)

# Bounds and revenues are summed in different orders; floating-point error must not prune a qualifying itemset.
_BOUND_SLACK = 1 - 1e-9

LONG_BRANCH = 500

# Number of itemsets (25 bytes each) sent to the tasks per block.
SETS_PER_BLOCK = 2_000_000


def mine_high_revenue_itemsets(
    baskets: DataFrame, min_share: float = 0.002, min_freq: int = 5
) -> DataFrame:
    """Mine multi-product itemsets in at least ``min_freq`` valued baskets that reach ``min_share`` of total revenue.

    Returns:
        A DataFrame with columns ``items``, ``num_items``, ``freq``, ``revenue`` and ``revenue_share``.
    """
    if not 0 < min_share <= 1:
        raise SettingError(
            f"min_share is {min_share}, but must be above 0 and at most 1"
        )
    baskets = baskets.select(
        monotonically_increasing_id(), "items", "values", basket_value()
    )
    baskets, totals = materialize_with_metrics(
        baskets.toDF("basket", "items", "values", "ceiling"),
        spool,
        revenue=coalesce(F.sum("ceiling"), lit(0.0)),
        num_sold=coalesce(F.sum(set_size("items")), lit(0)),
    )
    min_revenue = min_share * totals["revenue"]
    min_bound = min_revenue * _BOUND_SLACK
    is_promising = (col("freq") >= min_freq) & (col("ceiling") >= min_bound)
    agg_exprs = [count("*").alias("freq"), F.sum("ceiling").alias("ceiling")]

    basket_items = baskets.select(
        "basket",
        "ceiling",
        inline(arrays_zip("items", "values")).alias("name", "value"),
    )
    # Order products by ascending upper bound so that best sellers have few candidate extensions.
    products, num_products = materialize_with_count(
        basket_items.groupBy("name").agg(*agg_exprs).filter(is_promising)
    )
    products = prepare_lookup_table(
        with_row_number(products, ["ceiling", "name"], "product", start=0).select(
            "name", "product"
        )
    )
    promising_items = basket_items.join(products, "name").select(
        "basket", "product", "value"
    )
    branches = spool(
        _build_initial_branches(
            repartition_by_row_count(promising_items, "basket", totals["num_sold"])
        )
    )

    levels = [
        products.select(col("product").alias("set"), array("name").alias("items"))
    ]
    while True:
        level = (
            _generate_occurrences(branches, min_freq)
            .groupBy("taken", "product")
            .agg(
                *agg_exprs,
                F.sum("earned").alias("revenue"),
                (F.sum("outlook") >= min_bound).alias("grows"),
            )
            .filter(is_promising)
            .transform(_flag_needed_itemsets)
            .filter(col("is_needed") | (col("revenue") >= min_revenue))
            .join(levels[-1].select(col("set").alias("taken"), "items"), "taken")
            .join(products, "product")
            .withColumns(
                {
                    "set": monotonically_increasing_id(),
                    "items": array_append("items", col("name")),
                }
            )
        )
        level, metrics = materialize_with_metrics(
            level, spool, needed=count_if("is_needed")
        )
        levels.append(level)
        if not metrics["needed"]:
            break
        branches = _prune_branches(
            branches, level.filter("is_needed"), metrics["needed"], num_products
        )

    high_revenue_itemsets = union_by_name(levels[1:]).filter(
        col("revenue") >= min_revenue
    )
    return high_revenue_itemsets.select(
        sort_array("items").alias("items"),
        set_size("items").alias("num_items"),
        "freq",
        "revenue",
        (col("revenue") / totals["revenue"]).alias("revenue_share"),
    )


def _build_initial_branches(items: DataFrame) -> DataFrame:
    """Collect each basket's promising products as candidate extensions of the empty itemset."""
    subtree_utility = F.sum("value").over(
        Window.partitionBy("basket").orderBy(desc("product"))
    )
    fields = {
        "earned": col("value"),
        "outlook": subtree_utility,
        "set": col("product"),
        "grows": lit(True),
    }
    options = sort_array(collect_list(struct("product", "value", *fields))).alias(
        "options"
    )
    return (
        items.withColumns(fields)
        .groupBy("basket")
        .agg(options)
        .filter(size("options") > 1)
        .select("options")
    )


def _prune_branches(
    branches: DataFrame, itemsets: DataFrame, num_itemsets: int, num_products: int
) -> DataFrame:
    """Build the pruned branches for the next pass. Itemsets that share a prefix are in the same block."""

    def prune(
        batches: Iterator[pa.RecordBatch], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        pruner = Pruner(block, num_products)
        for batch in batches:
            yield from (
                pa.record_batch({"options": extended})
                for extended in pruner.grown(batch["options"])
            )

    itemsets = itemsets.select("taken", "product", "set", "grows")
    return scan_with_blocks(
        branches,
        itemsets,
        "taken",
        num_itemsets / SETS_PER_BLOCK,
        prune,
        branches.schema,
    )


def _generate_occurrences(branches: DataFrame, min_freq: int) -> DataFrame:
    """Expand branches with ``_extend_by_two_items``, keeping only frequent product pairs for long branches."""
    max_length = branches.agg(F.max(size("options.product"))).first()[0] or 0
    if max_length <= LONG_BRANCH:
        return _extend_by_two_items(branches, max_length)
    is_long = size("options") > LONG_BRANCH
    frequent_pairs = count_frequent_pairs(
        branches.select(col("options.product").alias("items")), min_freq, max_length
    )
    frequent_pairs = prepare_lookup_table(
        frequent_pairs.toDF("taken_product", "product", "freq")
    )
    long_pairs = _extend_by_two_items(branches.filter(is_long)).join(
        frequent_pairs, ["taken_product", "product"], "semi"
    )
    return _extend_by_two_items(branches.filter(~is_long)).unionByName(long_pairs)


def _extend_by_two_items(
    branches: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Explode each branch into a row per extendable prefix (``taken``) and later ``product``, for aggregation."""
    pair_inputs = branches.withColumn("left", col("options")).withColumnRenamed(
        "options", "right"
    )
    prefix = col("product_a")
    extension = col("product_b")
    return (
        explode_cross_pairs(pair_inputs, max_length)
        .filter(prefix.grows & (prefix.product < extension.product))
        .select(
            prefix["set"].alias("taken"),
            prefix.product.alias("taken_product"),
            extension.product.alias("product"),
            (prefix.earned + extension.value).alias("earned"),
            (prefix.value + extension.outlook).alias("outlook"),
            prefix.outlook.alias("ceiling"),
        )
    )


def _flag_needed_itemsets(level: DataFrame) -> DataFrame:
    """Flag itemsets needed by the next pass, which joins each extendable itemset to later ones with the same prefix."""
    prefix_window = Window.partitionBy("taken")
    first_extendable = F.min(when(col("grows"), col("product"))).over(prefix_window)
    is_needed = (col("product") >= first_extendable) & (
        first_extendable < F.max("product").over(prefix_window)
    )
    return level.withColumn("is_needed", coalesce(is_needed, lit(False)))
