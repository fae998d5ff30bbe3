"""Ingest shop exports as they arrive, deduplicating by file name and content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    sha2,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.operators.frames import repartition_small_scan
from tillwise.scratch import prepare_lookup_table, materialize, materialize_with_metrics
from tillwise.sources import exports
from tillwise.sources.batch_tables import AppendTable
from tillwise.streaming.job import StreamJob

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, digest string, "
    "status string, data_rows bigint, missing_columns string"
)
_LINES_SCHEMA = (
    "file_id bigint, record_number bigint, transaction_id string, customer_id string, timestamp timestamp, "
    "product_id string, product_name string, category string, quantity double, price double"
)


def watch_folder(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read the non-empty files arriving in a landing directory as a stream of deliveries."""
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger)
        .load(landing_dir)
    )
    return file_stream.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string"),
    )


class ExportLoader(StreamJob):
    """Logs every delivery in an ingestion ledger and appends the records of valid ones to the lines table.

    A delivery with the same file name and content as an earlier one is a duplicate and is not loaded again.
    Content is compared using the SHA-256 digest stored in the ledger.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self.lines = AppendTable(spark, f"{folder}/lines", _LINES_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "deliveries": stream.withColumn(
                "digest", sha2("content", 256)
            ).writeStream.foreachBatch(self._load)
        }

    def refused(self) -> DataFrame:
        """Return the rejected deliveries with their rejection reasons."""
        return exports.refused(self.ledger.read()).drop("digest")

    def result(self) -> DataFrame:
        """Return counts of deliveries, rejections, distinct versions loaded and rows loaded per file name."""
        is_valid = col("status") == exports.USABLE
        return (
            self.ledger.read()
            .groupBy("file_name", "digest", "status", "data_rows")
            .agg(count("*").alias("copies"), F.max("received_at").alias("received_at"))
            .groupBy("file_name")
            .agg(
                F.sum("copies").alias("deliveries"),
                F.sum(when(is_valid, 0).otherwise(col("copies"))).alias("refused"),
                count_if(is_valid).alias("loaded"),
                F.sum(when(is_valid, col("data_rows")).otherwise(0)).alias(
                    "loaded_rows"
                ),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def _load(self, deliveries: DataFrame, batch_id: int) -> None:
        # Deduplication compares digests, so file contents are never shuffled by file name.
        deliveries, metrics = materialize_with_metrics(
            repartition_small_scan(deliveries, "file_id"),
            largest=F.max(octet_length("content")),
        )
        dedup_key = ["file_name", "digest"]
        first_deliveries = materialize(
            deliveries.groupBy(*dedup_key).agg(F.min("file_id").alias("file_id"))
        )
        existing_keys = (
            self.ledger.read(
                before=batch_id, matching=first_deliveries.select(*dedup_key)
            )
            .select(*dedup_key)
            .distinct()
        )
        new_deliveries = deliveries.join(
            prepare_lookup_table(
                first_deliveries.join(existing_keys, dedup_key, "anti").select(
                    "file_id"
                )
            ),
            "file_id",
            "semi",
        )
        self.lines.commit(
            batch_id, exports.parse_export_lines(new_deliveries, metrics["largest"])
        )
        self.ledger.commit(batch_id, exports.validate_exports(deliveries))
