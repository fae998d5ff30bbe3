"""Streaming jobs that select offers and track frequent product pairs for checkout carts."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillwise.errors import SettingError
from tillwise.functions.sets import set_size
from tillwise.operators.baskets import build_cart_baskets
from tillwise.operators.frames import top_n
from tillwise.operators.offers import select_best_offer, index_rules
from tillwise.operators.pairs import explode_pairs
from tillwise.scratch import materialize, materialize_with_metrics
from tillwise.sources.batch_tables import AppendTable
from tillwise.streaming.job import StreamJob

# Minimum number of pairs a task buffers before merging them into its summary.
POOLED_PAIRS = 500_000

_PAIR_COLUMNS = ["product_a", "product_b"]


class OfferService(StreamJob):
    """Appends the best offer for each incoming cart to a table."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "cart_id bigint, offer string, confidence double, lift double"
        self.offers = AppendTable(spark, f"{folder}/offers", schema)
        self._index = index_rules(rules)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "offers": stream.select("cart_id", "products").writeStream.foreachBatch(
                self._answer
            )
        }

    def result(self) -> DataFrame:
        return self.offers.read()

    def _answer(self, carts: DataFrame, batch_id: int) -> None:
        self.offers.commit(batch_id, select_best_offer(carts, self._index))


class HeavyHitterPairTracker(StreamJob):
    """Tracks the most frequent product pairs across all carts using a fixed number of counters.

    The state is a mergeable Misra-Gries summary (Agarwal et al., PODS 2012). Each task in a micro-batch builds a
    local summary. These are merged into the state, and the largest count beyond the counter limit is subtracted from
    every counter. Counts are never overestimated, and are underestimated by less than ``max_error`` of all pairs seen.
    Every pair with a share of at least ``min_share`` is reported, and none with less than ``min_share - max_error``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.0005,
        max_error: float = 0.0001,
    ) -> None:
        if not 0 < max_error < min_share <= 1:
            raise SettingError(
                "max_error must be above 0 and below min_share, and min_share at most 1"
            )
        super().__init__(spark, folder)
        schema = "product_a string, product_b string, freq bigint, total_pairs bigint"
        self.summary = AppendTable(spark, f"{folder}/summary", schema)
        self._counters = math.ceil(1 / max_error)
        self._reported_share = min_share - max_error

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "summary": build_cart_baskets(stream)
            .select("items")
            .writeStream.foreachBatch(self._update)
        }

    def result(self) -> DataFrame:
        heavy_hitters = self.summary.read().filter(
            col("freq") >= self._reported_share * col("total_pairs")
        )
        return heavy_hitters.withColumnRenamed("freq", "est_freq")

    def _update(self, carts: DataFrame, batch_id: int) -> None:
        size = set_size("items")
        carts, batch_metrics = materialize_with_metrics(
            carts, ordered_pairs=coalesce(F.sum(size * (size - 1)), lit(0))
        )
        summary = self.summary.read(before=batch_id)
        total_pairs = (
            summary.agg(F.max("total_pairs")).first()[0] or 0
        ) + batch_metrics["ordered_pairs"] // 2

        partial_counts = summarize_partitions(
            explode_pairs(carts), self._counters
        ).unionByName(summary.drop("total_pairs"))
        counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("freq").alias("freq"))
        decrement = F.max(when(col("rank") > self._counters, col("freq")).otherwise(0))
        top_pairs, merge_metrics = materialize_with_metrics(
            top_n(counts, self._counters + 1, [desc("freq"), *_PAIR_COLUMNS]),
            overflow=decrement,
        )
        # Keep counters that reach zero so that at least one row always stores total_pairs.
        self.summary.replace(
            batch_id,
            top_pairs.withColumns(
                {
                    "freq": col("freq") - merge_metrics["overflow"],
                    "total_pairs": lit(total_pairs),
                }
            ),
        )


def summarize_partitions(pairs: DataFrame, num_counters: int) -> DataFrame:
    """Build a Misra-Gries summary per partition, holding at most ``num_counters`` pairs and their ``freq``.

    The result is materialized because a retried task may see its rows in a different order and produce a
    different summary.
    """

    def merge_summaries(tables: list[pa.Table]) -> pa.Table:
        counts = (
            pa.concat_tables(tables)
            .group_by(_PAIR_COLUMNS, use_threads=False)
            .aggregate([("freq", "sum")])
        )
        counts = counts.sort_by([("freq_sum", "descending")])
        decrement = (
            counts["freq_sum"][num_counters] if counts.num_rows > num_counters else 0
        )
        top_pairs = counts.slice(0, num_counters)
        return (
            top_pairs.select(_PAIR_COLUMNS)
            .append_column("freq", pc.subtract(top_pairs["freq_sum"], decrement))
            .cast(tables[0].schema)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(pa.table(batch))
            if sum(map(len, buffer)) >= num_counters + POOLED_PAIRS:
                buffer = [merge_summaries(buffer)]
        if buffer:
            yield from merge_summaries(buffer).to_batches()

    unit_counts = pairs.select(*_PAIR_COLUMNS, lit(1).cast("long").alias("freq"))
    return materialize(unit_counts.mapInArrow(summarize_partition, unit_counts.schema))
