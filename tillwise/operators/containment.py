"""Find or count the baskets that contain given itemsets, without a cross join."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from tillwise import scratch
from tillwise.functions.sets import contains_all
from tillwise.kernels.itemsets import ItemsetCounter
from tillwise.operators.frames import evaluate_once

# Above this limit, itemsets are joined to the baskets instead of being broadcast.
MAX_BROADCAST_SETS = 500_000

LONG_BASKET = 500


class ProductLookup:
    """A materialized lookup table that joins to baskets on the product in its ``key`` column."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        rows, metrics = scratch.materialize_with_metrics(
            rows, size=scratch.estimate_size_bytes(rows)
        )
        self._rows = scratch.apply_join_hint(rows, metrics["size"])
        self._key = key
        self._is_broadcast = metrics["size"] <= scratch.MAX_BROADCAST_BYTES

    def join(self, baskets: DataFrame) -> DataFrame:
        """Join each basket to the lookup rows whose product is in its ``items``, keeping the columns of both.

        Without a broadcast, a basket is shuffled once per product. Long baskets shuffle only a surrogate id instead.
        """
        baskets = baskets.withColumn("items", evaluate_once(array_distinct("items")))
        if self._is_broadcast:
            return self._by_product(baskets)
        baskets = scratch.spool(
            baskets.withColumn("_basket", monotonically_increasing_id())
        )
        is_long = size("items") > LONG_BASKET
        matches = self._by_product(baskets.filter(is_long)).select(
            "_basket", *self._rows.columns
        )
        long_basket_matches = baskets.filter(is_long).join(matches, "_basket")
        return (
            self._by_product(baskets.filter(~is_long))
            .unionByName(long_basket_matches)
            .drop("_basket")
        )

    def _by_product(self, baskets: DataFrame) -> DataFrame:
        return baskets.withColumn(self._key, explode_outer("items")).join(
            self._rows, self._key
        )


class SetIndex:
    """An index of distinct rows with non-empty itemsets, for set containment joins against baskets.

    Each itemset and its rows are keyed by one anchor item. That turns containment into an equi-join
    that produces each match once. The anchor is the item that appears in the fewest rows, so best sellers
    seldom become join keys, which limits skew.
    """

    def __init__(self, patterns: DataFrame, itemset_col: str) -> None:
        exploded = patterns.withColumn("_anchor", explode(itemset_col))
        rarest_item = F.min(struct("_uses", "_anchor"))["_anchor"]
        index_entries = (
            exploded.join(
                exploded.groupBy("_anchor").agg(count("*").alias("_uses")), "_anchor"
            )
            .groupBy(itemset_col)
            .agg(
                rarest_item.alias("_anchor"),
                collect_set(struct(*patterns.columns)).alias("_rows"),
            )
            .select(
                "_anchor",
                array_remove(itemset_col, col("_anchor")).alias("_others"),
                "_rows",
            )
        )
        self._filed = ProductLookup(index_entries, "_anchor")

    def match(self, baskets: DataFrame) -> DataFrame:
        """Join each basket to the indexed rows whose itemset its ``items`` contain, keeping the columns of both."""
        matches = self._filed.join(baskets).filter(contains_all("items", "_others"))
        return matches.select(*baskets.columns, inline("_rows"))


def count_sets(
    baskets: DataFrame, itemsets: DataFrame, by: str | None = None
) -> DataFrame:
    """Return ``items`` and ``freq`` for each non-empty itemset in ``itemsets.items`` that occurs in a basket.

    Itemsets small enough to broadcast are counted within each partition, and only the partial counts are shuffled.
    Larger inputs fall back to a join, with the same result.

    Args:
        by: a basket column to group the counts by. Baskets where it is null are excluded.
    """
    itemsets = itemsets.select("items").filter(array_size("items") > 0).distinct()
    baskets = baskets.select(
        (col(by) if by else lit(0)).alias("group"), "items"
    ).dropna()
    itemsets, metrics = scratch.materialize_with_metrics(
        itemsets, count=count("*"), size=scratch.estimate_size_bytes(itemsets)
    )
    if not metrics["count"]:
        partial_counts = baskets.limit(0).withColumn("freq", lit(0))
    elif (
        metrics["count"] <= MAX_BROADCAST_SETS
        and metrics["size"] <= scratch.MAX_BROADCAST_BYTES
    ):
        partial_counts = _count_per_partition(
            baskets, itemsets.toArrow()["items"].combine_chunks()
        )
    else:
        matches = SetIndex(itemsets.toDF("wanted"), "wanted").match(baskets)
        partial_counts = matches.select(
            "group", col("wanted").alias("items"), lit(1).alias("freq")
        )
    group_cols = [col("group").alias(by)] if by else []
    return partial_counts.groupBy(*group_cols, "items").agg(F.sum("freq").alias("freq"))


def _count_per_partition(baskets: DataFrame, itemsets: pa.ListArray) -> DataFrame:
    broadcast_itemsets = baskets.sparkSession.sparkContext.broadcast(itemsets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ItemsetCounter(broadcast_itemsets.value)
        totals = defaultdict(int)
        for batch in batches:
            for group in batch["group"].unique():
                totals[group] += counter.count(
                    batch["items"].filter(pc.equal(batch["group"], group))
                )
        for group, freq in totals.items():
            counts = pa.record_batch(
                {
                    "group": pa.repeat(group, len(freq)),
                    "items": broadcast_itemsets.value,
                    "freq": freq,
                }
            )
            yield counts.filter(freq > 0)

    group_type = baskets.schema["group"].dataType.simpleString()
    return baskets.mapInArrow(
        count_partition, f"group {group_type}, items array<string>, freq bigint"
    )
