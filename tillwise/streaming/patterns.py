"""Incrementally maintain product, pair and rule counts as baskets change.

A late-arriving line can add an item to a basket, replace a product name or move the basket to another week.
Counters therefore retract the old basket version's contribution and add that of the new version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    date_sub,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions import utc
from tillwise.functions.validity import is_valid_line
from tillwise.operators.baskets import to_signed_deltas
from tillwise.operators.frames import union_by_name
from tillwise.operators.offers import contains_consequent, index_rules
from tillwise.operators.pairs import count_cross_pairs, count_within
from tillwise.operators.rules import RULE_KEY
from tillwise.scratch import materialize, materialize_with_metrics
from tillwise.sources.batch_tables import CounterTable
from tillwise.sources.tables import inline_table
from tillwise.streaming.changes import basket_changes, accumulate_sets_by_key
from tillwise.streaming.job import StreamJob
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


class SlidingSupport(StreamJob):
    """Tracks frequent products over multi-day sliding windows that start at each UTC midnight.

    Distinct counts are not additive, so the state holds the sale dates per transaction and product, and a new date
    increments only the windows not already covered. Rows with a null product name hold the transaction totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, min_support: float = 0.01
    ) -> None:
        super().__init__(spark, folder)
        self.counts = CounterTable(
            spark,
            f"{folder}/counts",
            "window_start date, product_name string",
            ["freq"],
        )
        self._days = days
        self._min_support = Thresholds(min_support).min_support

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = stream.filter(is_valid_line() & col("timestamp").isNotNull()).select(
            "transaction_id",
            explode(array("product_name", lit(None))).alias("product_name"),
            utc.day("timestamp").alias("sold_on"),
        )
        sale_date_changes = accumulate_sets_by_key(
            sales, ["transaction_id", "product_name"], ["sold_on"]
        )
        return {
            "counts": sale_date_changes.writeStream.outputMode("update").foreachBatch(
                self._count
            )
        }

    def result(self) -> DataFrame:
        counts = self.counts.read()
        totals = counts.filter(isnull("product_name")).select(
            "window_start", col("freq").alias("transactions")
        )
        return (
            counts.filter(isnotnull("product_name"))
            .join(totals, "window_start")
            .withColumn("support", col("freq") / col("transactions"))
            .filter(col("support") >= self._min_support)
        )

    def _count(self, sale_date_changes: DataFrame, batch_id: int) -> None:
        new_window_starts = array_except(
            self._windows("now.sold_on"), self._windows("before.sold_on")
        )
        windows = sale_date_changes.select(
            explode(new_window_starts).alias("window_start"), "product_name"
        )
        self.counts.commit(
            batch_id,
            windows.groupBy("window_start", "product_name").agg(
                count("*").alias("freq")
            ),
        )

    def _windows(self, dates_col: str) -> Column:
        return flatten(
            transform(
                dates_col,
                lambda day: array(*(date_sub(day, n) for n in range(self._days))),
            )
        )


class PairCounter(StreamJob):
    """Counts the baskets containing each product pair. The row with null products holds the total basket count."""

    def __init__(self, spark: SparkSession, folder: str, min_freq: int = 2) -> None:
        super().__init__(spark, folder)
        self.counts = CounterTable(
            spark, f"{folder}/counts", "product_a string, product_b string", ["freq"]
        )
        self._min_freq = min_freq

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": basket_changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._count)
        }

    def result(self) -> DataFrame:
        is_total = isnull("product_a")
        counts = self.counts.read()
        num_baskets = counts.filter(is_total).agg(F.sum("freq")).first()[0]
        pairs = counts.filter(~is_total & (col("freq") >= self._min_freq))
        return pairs.withColumn("support", col("freq") / num_baskets)

    def _count(self, changes: DataFrame, batch_id: int) -> None:
        # Update only the pairs involving a product that was added to or removed from the basket.
        delta_cols = (
            struct(
                array_except(left, right).alias("moved"),
                lit(sign).alias("sign"),
                size(right).alias("had"),
            )
            for left, right, sign in (
                ("items", "old_items", 1),
                ("old_items", "items", -1),
            )
        )
        item_deltas, metrics = materialize_with_metrics(
            changes.select(
                array_intersect("items", "old_items").alias("stayed"),
                inline(array(*delta_cols)),
            ),
            new_baskets=count_if(col("had") == 0),
        )
        within_pairs = count_within(
            item_deltas.select(col("moved").alias("items"), "sign"), weight="sign"
        )
        cross_pairs = count_cross_pairs(
            item_deltas.withColumnsRenamed({"moved": "left", "stayed": "right"}), "sign"
        ).withColumns(
            {
                "product_a": least("product_a", "product_b"),
                "product_b": greatest("product_a", "product_b"),
            }
        )
        basket_count_delta = inline_table(
            changes.sparkSession, "freq bigint", [(metrics["new_baskets"],)]
        )
        self.counts.commit(
            batch_id, union_by_name([within_pairs, cross_pairs, basket_count_delta])
        )


class RuleMonitor(StreamJob):
    """Evaluates published rules on each week's live baskets and alerts when confidence drops below a threshold."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        alert_threshold: float = DEFAULT_THRESHOLDS.min_confidence,
    ) -> None:
        super().__init__(spark, folder)
        key_schema = "week_start date, antecedent array<string>, consequent string"
        self.counts = CounterTable(
            spark, f"{folder}/counts", key_schema, ["triggered", "confirmed"]
        )
        self._rules = rules
        self._index = index_rules(rules)
        self._alert_below = alert_threshold

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        changes = basket_changes(
            stream.withColumn("week_start", utc.week_start("timestamp")), "week_start"
        )
        basket_deltas = to_signed_deltas(changes, "week_start").filter(
            isnotnull("week_start")
        )
        return {
            "counts": basket_deltas.writeStream.outputMode("update").foreachBatch(
                self._count
            )
        }

    def result(self) -> DataFrame:
        live_confidence = col("confirmed") / col("triggered")
        return (
            self.counts.read()
            .join(self._rules, list(RULE_KEY))
            .select(
                "week_start",
                *RULE_KEY,
                "triggered",
                "confirmed",
                live_confidence.alias("live_confidence"),
                col("confidence").alias("mined_confidence"),
                (live_confidence < self._alert_below).alias("alert"),
            )
        )

    def _count(self, basket_deltas: DataFrame, batch_id: int) -> None:
        # Materialize first: a join with an empty rule set would skip reading the batch, leaving its state unwritten.
        counts = (
            self._index.match(materialize(basket_deltas))
            .groupBy("week_start", *RULE_KEY)
            .agg(
                F.sum("sign").alias("triggered"),
                F.sum(when(contains_consequent(), col("sign")).otherwise(0)).alias(
                    "confirmed"
                ),
            )
        )
        self.counts.commit(batch_id, counts)
