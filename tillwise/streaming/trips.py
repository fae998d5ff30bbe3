"""Sessionize each customer's closely spaced transactions into shopping trips.

A session window would cause skew by sending all lines of the walk-in account to one task. Instead, time is bucketed
into slots as long as the maximum gap, so a customer's lines in one slot always belong to the same trip. Only one span
per slot is sorted per customer, and distinct counts use a regular two-stage aggregation.

Purchases and trips are partitioned by day, with each trip stored under every day it spans. A micro-batch therefore
reads only the partitions of the trips it affects, no matter how late its lines arrive.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions import utc
from tillwise.functions.validity import is_valid_line
from tillwise.operators.frames import union_by_name
from tillwise.scratch import materialize, materialize_with_metrics
from tillwise.sources.batch_tables import AppendTable, UpsertTable
from tillwise.streaming.job import StreamJob

_PURCHASES_SCHEMA = "customer_id string, timestamp timestamp, slot bigint, transaction_id string, product_name string"
_TRIPS_SCHEMA = "customer_id string, trip_start timestamp, trip_end timestamp, transactions bigint, num_items bigint"
_TRIP_KEY = ["customer_id", "trip_start", "day"]


class TripBuilder(StreamJob):
    """Maintains a trip table incrementally. Each micro-batch recomputes only the trips it starts, extends or merges.

    A stored trip that is merged into one with an earlier start is overwritten by a tombstone (null ``trip_end``).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: dt.timedelta = dt.timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self.purchases = AppendTable(
            spark, f"{folder}/purchases", f"{_PURCHASES_SCHEMA}, day date", by_day=True
        )
        self.trips = UpsertTable(
            spark,
            f"{folder}/trips",
            f"{_TRIPS_SCHEMA}, day date",
            _TRIP_KEY,
            by_day=True,
        )
        self._max_gap = max_gap

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stream.filter(is_valid_line()).select(
            "customer_id", "timestamp", "transaction_id", "product_name"
        )
        bucketed_lines = lines.dropna().withColumn(
            "slot", utc.time_bucket_index("timestamp", self._max_gap)
        )
        return {
            "trips": bucketed_lines.withColumn(
                "day", utc.day("timestamp")
            ).writeStream.foreachBatch(self._update)
        }

    def result(self) -> DataFrame:
        return (
            self.trips.read()
            .filter(isnotnull("trip_end") & (col("day") == utc.day("trip_start")))
            .drop("day")
        )

    def _update(self, lines: DataFrame, batch_id: int) -> None:
        spans = materialize(
            self._spans_of_touched_trips(
                self.purchases.commit(batch_id, lines), batch_id
            )
        )
        trip_cols = ["customer_id", "trip_start", "trip_end"]
        trips = spans.select(*trip_cols).distinct()
        days = [
            row.day
            for row in trips.select(_explode_date_range("trip_start", "trip_end"))
            .distinct()
            .collect()
        ]

        first_slot, last_slot = (
            utc.time_bucket_index(name, self._max_gap)
            for name in ("trip_start", "trip_end")
        )
        recomputed_trips = (
            self.purchases.read(before=batch_id + 1, days=days)
            .join(
                trips.withColumn("slot", explode(sequence(first_slot, last_slot))),
                ["customer_id", "slot"],
            )
            .groupBy(*trip_cols)
            .agg(
                count_distinct("transaction_id").alias("transactions"),
                count_distinct("product_name").alias("num_items"),
            )
            .select("*", _explode_date_range("trip_start", "trip_end"))
        )
        tombstones = spans.filter(~col("is_new") & (col("first") != col("trip_start")))
        tombstones = tombstones.select(
            "customer_id",
            col("first").alias("trip_start"),
            _explode_date_range("first", "last"),
        )
        self.trips.commit(batch_id, union_by_name([recomputed_trips, tombstones]))

    def _spans_of_touched_trips(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the spans of the batch's slots and adjacent stored trips, each with its updated trip boundaries."""
        new_spans = lines.groupBy("customer_id", "slot").agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            lit(True).alias("is_new"),
        )
        gap_micros = utc.to_micros(self._max_gap)
        lower_bound = timestamp_micros(unix_micros("first") - gap_micros)
        upper_bound = timestamp_micros(unix_micros("last") + gap_micros)
        new_spans, metrics = materialize_with_metrics(
            new_spans.select("*", _explode_date_range(lower_bound, upper_bound)),
            days=collect_set("day"),
        )
        stored_trips = self.trips.read(
            batch_id,
            matching=new_spans.select("customer_id", "day").distinct(),
            days=metrics["days"],
        )
        adjacent_trips = stored_trips.join(new_spans, ["customer_id", "day"])
        adjacent_trips = adjacent_trips.filter(
            (col("trip_start") <= upper_bound) & (col("trip_end") >= lower_bound)
        ).select(
            "customer_id",
            col("trip_start").alias("first"),
            col("trip_end").alias("last"),
        )

        customer_window = Window.partitionBy("customer_id").orderBy("first")
        previous_max_end = F.max("last").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        trip_window = Window.partitionBy("customer_id", "trip")
        return (
            union_by_name(
                [
                    new_spans.drop("slot", "day"),
                    adjacent_trips.distinct().withColumn("is_new", lit(False)),
                ]
            )
            .withColumn("opens_trip", lower_bound > previous_max_end)
            .withColumn("trip", count_if("opens_trip").over(customer_window))
            .withColumns(
                {
                    "trip_start": F.min("first").over(trip_window),
                    "trip_end": F.max("last").over(trip_window),
                }
            )
        )


def _explode_date_range(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(utc.day(start), utc.day(end))).alias("day")
