"""Base class for streaming jobs: query startup, state store configuration and table replay."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources import files

MAX_FILES_PER_BATCH = 2000

# State that never expires outgrows the executor heap, so default to the RocksDB state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reporting the number of state rows would cost a second lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """One or more streaming queries that incrementally maintain a result in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return stream writers by query name, fully configured except for checkpoint location and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self,
        stream: DataFrame,
        num_partitions: int | None = None,
        **trigger: str | bool,
    ) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints, without blocking.

        Args:
            num_partitions: number of state partitions; defaults to the session's shuffle partitions. Spark
                fixes this value in the checkpoint on the first run.
            trigger: keyword arguments for ``DataStreamWriter.trigger``.
        """
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_SETTINGS.items()
        }
        if num_partitions:
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        queries = []
        with _query_start_lock, _temporary_conf(self.spark, settings):
            for name, writer in self.writers(stream).items():
                configured_writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    configured_writer.start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                )
        return queries

    def catch_up(
        self, stream: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, stop the queries and return the result."""
        queries = self.start(stream, num_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def replay(self, path: str, schema: str, num_batches: int = 3) -> DataFrame:
        """Replay a Parquet table unchanged through the job in micro-batches and return the result."""
        return self.catch_up(*self.replayed(path, schema, num_batches))

    def replayed(
        self, path: str, schema: str, num_batches: int = 3, landing: str = "landing"
    ) -> tuple[DataFrame, int]:
        """Return a Parquet table as a stream, with a partition count sized for one micro-batch or the cluster.

        A table with enough files is streamed in place. Otherwise it is first split into smaller files in the job's
        ``landing`` subfolder. The files are written only once, so a resumed job sees the same files it already read.
        """
        source_df = self.spark.read.schema(schema).parquet(path)
        num_splits = max(1, source_df.rdd.getNumPartitions())
        if files.count_input_files(source_df) < max(2, num_batches):
            path = f"{self.folder}/{landing}"
            if not files.is_complete(self.spark, path):
                rows_per_file = math.ceil(source_df.count() / num_batches / num_splits)
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    path, mode="overwrite"
                )
            source_df = self.spark.read.schema(schema).parquet(path)
        num_files = max(1, files.count_input_files(source_df))
        files_per_batch = min(
            MAX_FILES_PER_BATCH, max(1, round(num_files / num_batches))
        )
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )
        return stream, max(
            num_splits * files_per_batch // num_files,
            self.spark.sparkContext.defaultParallelism,
        )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries copy the config at startup, so they keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
