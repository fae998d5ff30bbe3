"""Track offer conversions by matching checkout offers against the purchase line feed."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions import utc
from tillwise.functions.validity import is_valid_line
from tillwise.operators.frames import union_by_name
from tillwise.operators.offers import select_best_offer, index_rules
from tillwise.scratch import prepare_lookup_table, materialize_with_metrics, spool
from tillwise.sources.batch_tables import AppendTable, UpsertTable
from tillwise.streaming.job import StreamJob

_CUSTOMER_OFFER_KEY = ["customer_id", "offer"]
_SALES_SCHEMA = "customer_id string, offer string, day date, bought_at timestamp, transaction_id string"
_OUTCOMES_SCHEMA = (
    f"cart_id bigint, requested_at timestamp, bought_before boolean, {_SALES_SCHEMA}"
)


class OfferConversionTracker(StreamJob):
    """Upserts each offer's outcome: the customer's first purchase of the product within ``attribution_window``.

    Carts and lines may arrive out of order. Both tables are partitioned by day, so a micro-batch reads only the days
    near its own rows. Sales are stored only for products that are the consequent of some rule.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        history: DataFrame,
        attribution_window: dt.timedelta = dt.timedelta(weeks=1),
    ) -> None:
        super().__init__(spark, folder)
        self.sales = AppendTable(spark, f"{folder}/sales", _SALES_SCHEMA, by_day=True)
        self.outcomes = UpsertTable(
            spark,
            f"{folder}/outcomes",
            _OUTCOMES_SCHEMA,
            ["cart_id", *_CUSTOMER_OFFER_KEY, "day"],
            by_day=True,
        )
        self._index = index_rules(rules)
        self._offerable = prepare_lookup_table(
            rules.select(col("consequent").alias("offer")).distinct()
        )
        self._owned = spool(
            self._offerable_sales(history)
            .select(*_CUSTOMER_OFFER_KEY, lit(True).alias("owns"))
            .distinct()
        )
        self._patience = attribution_window
        self._days = math.ceil(attribution_window / dt.timedelta(days=1))

    def events(self, carts: DataFrame, lines: DataFrame) -> DataFrame:
        """Union the cart and purchase line streams into the job's single input stream."""
        requests = carts.filter(isnotnull("customer_id")).select(
            "cart_id", "customer_id", "requested_at", "products"
        )
        return union_by_name([requests, self._offerable_sales(lines).dropna()])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"outcomes": stream.writeStream.foreachBatch(self._update)}

    def result(self) -> DataFrame:
        return self.outcomes.read().select(
            "cart_id", "offer", "bought_at", "transaction_id", "bought_before"
        )

    def _offerable_sales(self, lines: DataFrame) -> DataFrame:
        sales = lines.filter(is_valid_line() & isnotnull("customer_id")).select(
            "customer_id",
            col("product_name").alias("offer"),
            col("timestamp").alias("bought_at"),
            "transaction_id",
        )
        return sales.join(self._offerable, "offer")

    def _update(self, events: DataFrame, batch_id: int) -> None:
        events = spool(events)
        sales = self.sales.commit(
            batch_id,
            events.filter(isnull("cart_id")).withColumn("day", utc.day("bought_at")),
        )
        lookback_day = explode(sequence(date_sub("day", self._days), "day")).alias(
            "day"
        )
        affected_keys, metrics = materialize_with_metrics(
            sales.select(*_CUSTOMER_OFFER_KEY, lookback_day).distinct(),
            spool,
            days=collect_set("day"),
        )
        affected_outcomes = self.outcomes.read(
            before=batch_id, matching=affected_keys, days=metrics["days"]
        )

        new_offers = self._offers(events.filter(isnotnull("cart_id")))
        offers, metrics = materialize_with_metrics(
            union_by_name([new_offers, affected_outcomes.select(new_offers.columns)]),
            spool,
            days=collect_set("day"),
        )
        days = {
            day + dt.timedelta(offset)
            for day in metrics["days"]
            for offset in range(self._days + 1)
        }
        sales = self.sales.read(
            before=batch_id + 1,
            matching=offers.select(_CUSTOMER_OFFER_KEY).distinct(),
            days=days,
        )
        self.outcomes.commit(
            batch_id, self._with_first_sale(offers, spool(sales.distinct()))
        )

    def _offers(self, carts: DataFrame) -> DataFrame:
        offers = (
            select_best_offer(carts, self._index).select("cart_id", "offer").dropna()
        )
        offers = offers.join(
            carts.select("cart_id", "customer_id", "requested_at"), "cart_id"
        )
        derived_columns = {
            "bought_before": isnotnull("owns"),
            "day": utc.day("requested_at"),
        }
        return (
            offers.join(self._owned, _CUSTOMER_OFFER_KEY, "left")
            .withColumns(derived_columns)
            .drop("owns")
        )

    def _with_first_sale(self, offers: DataFrame, sales: DataFrame) -> DataFrame:
        """Add the first sale within the attribution window to each offer.

        To limit join fan-out, the only candidates are the next sale on the same day and the first of each later day.
        """
        sale = when(isnotnull("bought_at"), struct("bought_at", "transaction_id"))
        lookahead_window = Window.partitionBy(*_CUSTOMER_OFFER_KEY, "day").orderBy(
            coalesce("requested_at", "bought_at").desc()
        )
        same_day = (
            union_by_name([offers, sales])
            .withColumn("sale", F.min(sale).over(lookahead_window))
            .filter(isnotnull("cart_id"))
        )
        first_daily_sales = sales.groupBy(
            *_CUSTOMER_OFFER_KEY, col("day").alias("later")
        ).agg(F.min(sale).alias("sale"))
        later_days = offers.withColumn(
            "later", explode(sequence(date_add("day", 1), date_add("day", self._days)))
        )
        is_attributable = unix_micros("sale.bought_at") - unix_micros(
            "requested_at"
        ) < utc.to_micros(self._patience)
        candidates_by_offer = union_by_name(
            [
                same_day,
                later_days.join(first_daily_sales, [*_CUSTOMER_OFFER_KEY, "later"]),
            ]
        ).groupBy(offers.columns)
        return candidates_by_offer.agg(
            F.min(when(is_attributable, col("sale"))).alias("sale")
        ).select(*offers.columns, "sale.*")
