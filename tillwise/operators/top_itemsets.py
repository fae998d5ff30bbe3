"""Find the top-k frequent itemsets of each size without requiring a support threshold.

Mining at a few decreasing support thresholds usually yields enough itemsets of every size. If it does not, a very
large number of rarer itemsets may tie for the remaining ranks, so the algorithm falls back to a beam search over
prefixes. Itemsets are extended in name order, so an itemset never ranks above its own prefix: its frequency is no
higher, and its formatted text sorts later. Only the top prefixes are therefore extended. The result is guaranteed
complete when its last itemset outranks every pruned prefix; otherwise the search is retried with a wider beam.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from tillwise.functions.measures import by_freq
from tillwise.functions.sets import format_itemset
from tillwise.operators.frames import union_by_name, top_n
from tillwise.operators.itemsets import chunked_itemsets, with_support
from tillwise.scratch import materialize_with_count, prepare_lookup_table, spool
from tillwise.thresholds import Thresholds

TRIAL_THRESHOLDS = (Thresholds(0.004, min_freq=5), Thresholds(0.001, min_freq=5))

BEAM_WIDTH_FACTOR = 4


def top_itemsets_per_size(
    baskets: DataFrame, sizes: Sequence[int] = (2, 3, 4), limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` itemsets of each size by frequency, with their ``rank`` within that size."""
    baskets, num_baskets = materialize_with_count(baskets.select("items"), spool)
    for min_count in sorted(
        {thresholds.min_count(num_baskets) for thresholds in TRIAL_THRESHOLDS},
        reverse=True,
    ):
        itemsets = chunked_itemsets(baskets, num_baskets, min_count, max(sizes))
        if itemsets is None:
            break
        top_itemsets = top_n(
            itemsets.filter(col("num_items").isin(list(sizes))),
            limit,
            by_freq(),
            by=["num_items"],
        )
        top_itemsets, num_top_itemsets = materialize_with_count(
            top_itemsets.select("rank", *itemsets.columns)
        )
        if num_top_itemsets == limit * len(set(sizes)):
            return top_itemsets

    # Drop baskets smaller than every requested size; they would only inflate the prefix counts.
    baskets = baskets.filter(F.size("items") >= min(sizes))
    beam_width = limit * BEAM_WIDTH_FACTOR
    while (top_itemsets := _beam_search(baskets, sizes, limit, beam_width)) is None:
        beam_width *= BEAM_WIDTH_FACTOR
    return with_support(top_itemsets, lit(num_baskets), "rank")


def _beam_search(
    baskets: DataFrame, sizes: Sequence[int], limit: int, beam_width: int
) -> DataFrame | None:
    """Extend the top ``beam_width`` itemsets of each size. Return None if the result may be incomplete."""
    occurrences = baskets.withColumnRenamed("items", "rest")
    item_cols: list[str] = []
    pruned_keys: list[tuple[int, bytes]] = []
    top_itemsets = []
    for size in range(1, max(sizes) + 1):
        item_cols.append(f"item_{size}")
        extended = occurrences.select(
            "*", posexplode("rest").alias("position", item_cols[-1])
        )
        counts = (
            extended.groupBy(*item_cols)
            .agg(count("*").alias("freq"))
            .withColumn("items", array(*item_cols))
        )
        ranked = prepare_lookup_table(top_n(counts, beam_width + 1, by_freq()))
        cutoff_rows = ranked.filter(col("rank").isin(limit, beam_width + 1)).withColumn(
            "text", format_itemset("items")
        )
        key_by_rank = {row["rank"]: _sort_key(row) for row in cutoff_rows.collect()}
        if size in sizes:
            if pruned_keys and (
                limit not in key_by_rank or key_by_rank[limit] > min(pruned_keys)
            ):
                return None
            top_itemsets.append(
                ranked.filter(col("rank") <= limit).select("rank", "items", "freq")
            )
        if beam_width + 1 in key_by_rank:
            pruned_keys.append(key_by_rank[beam_width + 1])
        occurrences = extended.join(
            ranked.filter(col("rank") <= beam_width), item_cols, "semi"
        ).select(
            *item_cols,
            F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
        )
    return union_by_name(top_itemsets)


def _sort_key(row: Row) -> tuple[int, bytes]:
    return -row["freq"], row["text"].encode()
