"""Clean, aggregate and monitor the stream of transaction lines using Spark's built-in stateful operators."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions import utc
from tillwise.functions.sets import set_size
from tillwise.functions.validity import LINE_CHECKS, is_valid_line, rejection_reason
from tillwise.operators.baskets import aggregate_baskets
from tillwise.operators.cleaning import LINE_KEY, get_invalid_lines
from tillwise.sources.batch_tables import UpsertTable
from tillwise.sources.tables import SCHEMAS, table_path
from tillwise.streaming.job import StreamJob


class LineCleaner(StreamJob):
    """Appends valid lines to a table, deduplicated by transaction and product ID, and quarantines invalid lines."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        clean_lines = stream.filter(is_valid_line()).dropDuplicates(list(LINE_KEY))
        return {
            name: df.writeStream.format("parquet").option(
                "path", table_path(self.folder, name)
            )
            for name, df in (
                ("lines", clean_lines),
                ("quarantine", get_invalid_lines(stream)),
            )
        }

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines, each with its first failed check in ``reason``."""
        return self._read("quarantine", f"{SCHEMAS['line_feed']}, reason string")

    def result(self) -> DataFrame:
        return self._read("lines", SCHEMAS["line_feed"])

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            table_path(self.folder, table_name)
        )


class BasketUpserter(StreamJob):
    """Upserts the basket of each transaction that has valid lines in a micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "transaction_id string, items array<string>, num_items bigint, last_arrived_at timestamp"
        self.baskets = UpsertTable(
            spark, f"{folder}/baskets", schema, key=["transaction_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        baskets = aggregate_baskets(
            stream, last_arrived_at=F.max("arrived_at")
        ).withColumn("num_items", set_size("items"))
        return {"baskets": _build_upsert_writer(baskets, self.baskets)}

    def result(self) -> DataFrame:
        return self.baskets.read()


class QualityMonitor(StreamJob):
    """Tracks data quality per arrival hour: total lines, rejections per check, valid lines and late valid lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: dt.timedelta = dt.timedelta(hours=1),
    ) -> None:
        super().__init__(spark, folder)
        is_late = unix_micros("arrived_at") - unix_micros("timestamp") > utc.to_micros(
            late_threshold
        )
        self._counters = {
            "raw_rows": count("*"),
            **{
                f"bad_{column}": count_if(rejection_reason() == column)
                for column in LINE_CHECKS
            },
            "valid_rows": count_if(is_valid_line()),
            "late_rows": count_if(is_valid_line() & is_late),
        }
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._counters)]
        )
        self.hours = UpsertTable(spark, f"{folder}/hours", schema, key=["hour_start"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_counts = stream.groupBy(
            utc.hour_start("arrived_at").alias("hour_start")
        ).agg(*(counter.alias(name) for name, counter in self._counters.items()))
        return {"hours": _build_upsert_writer(hourly_counts, self.hours)}

    def result(self) -> DataFrame:
        return self.hours.read()


def _build_upsert_writer(aggregates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregates into ``table`` under its batch ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch_df)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
