"""Parquet tables updated in numbered batches, for streams and merges that may be interrupted at any time.

Each batch has its own directory, which readers ignore until Spark writes its ``_SUCCESS`` marker. Rewriting a batch
ID overwrites that batch, so retries are idempotent. Write cost is proportional to the changes, and periodic
snapshots keep reads fast. Superseded directories are left to the storage retention policy. Batches are grouped into
``shelf-*`` parent directories, which reads list newest first, stopping at the latest snapshot.
"""

import datetime as dt
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillwise.sources import files

# A snapshot rewrites the table. It is considered at a fixed batch interval and taken only once the batches since the
# last snapshot reach a minimum fraction of the total, keeping the amortized cost per batch constant as the table grows.
MIN_BATCHES_PER_SNAPSHOT = 32
SNAPSHOT_SHARE = 0.1

BATCHES_PER_SHELF = 256


class AppendTable:
    """A table that appends each batch's rows. ``by_day`` partitions them by the non-null date column ``day``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_day: bool = False
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._by_day = by_day

    def commit(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as this batch's changes and return them read back from storage."""
        self._write("batch", batch_id, rows)
        at_snapshot_interval = (batch_id + 1) % MIN_BATCHES_PER_SNAPSHOT == 0
        if (
            at_snapshot_interval
            and len(self._folders(before=batch_id + 1)[1]) >= SNAPSHOT_SHARE * batch_id
        ):
            self.replace(batch_id, self.read(before=batch_id + 1))
        return self._load([self._folder("batch", batch_id)]).drop("_batch")

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as a full snapshot of the table as of this batch."""
        self._write("snapshot", batch_id, rows)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        days: Collection[dt.date] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state ``before`` the given batch ID.

        Args:
            matching: filter rows by a semi join on this DataFrame's columns, which must be key columns.
            days: read only the partitions for these days.
        """
        snapshot_paths, change_paths = self._folders(before)
        dfs = [self._load(snapshot_paths, days), self._load(change_paths, days)]
        if matching is not None:
            dfs = [df.join(matching, matching.columns, "semi") for df in dfs]
        return (self._combine(*dfs) if change_paths else dfs[0]).drop("_batch")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return next((batch_id + 1 for batch_id, _ in self._complete(None)), 0)

    def _combine(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot.unionByName(changes)

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        rows = rows.to(StructType.fromDDL(self._schema)).withColumn(
            "_batch", lit(batch_id).cast("long")
        )
        writer = rows.write
        if self._by_day:
            writer = (
                rows.withColumn("filed_on", col("day"))
                .hint("rebalance", "day")
                .write.partitionBy("filed_on")
            )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, batch_id), mode="overwrite"
        )

    def _load(
        self, folders: Sequence[str], days: Collection[dt.date] | None = None
    ) -> DataFrame:
        if days is not None:
            patterns = (
                f"{folder}/filed_on={{{','.join(map(str, days))}}}"
                for folder in folders
                if days
            )
            folders = [
                path
                for pattern in patterns
                for path in files.matching(self._spark, pattern)
            ]
        reader = self._spark.read.schema(f"{self._schema}, _batch bigint")
        return reader.option("recursiveFileLookup", self._by_day).parquet(*folders)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._path}/shelf-{batch_id // BATCHES_PER_SHELF:08d}/{batch_id:010d}-{kind}"

    def _complete(self, before: int | None) -> Iterator[tuple[int, str]]:
        """Yield ``(batch_id, kind)`` for committed writes, newest first. A snapshot is yielded before its own batch."""
        for group_dir in sorted(
            files.matching(self._spark, f"{self._path}/shelf-[0-9]*"), reverse=True
        ):
            for marker in sorted(
                files.matching(self._spark, f"{group_dir}/[0-9]*/_SUCCESS"),
                reverse=True,
            ):
                batch_id, kind = marker.split("/")[-2].split("-")
                if before is None or int(batch_id) < before:
                    yield int(batch_id), kind

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the batches after it."""
        change_paths = []
        for batch_id, kind in self._complete(before):
            if kind == "snapshot":
                return [self._folder(kind, batch_id)], change_paths
            change_paths.append(self._folder(kind, batch_id))
        return [], change_paths


class UpsertTable(AppendTable):
    """A table that keeps the row from the latest batch for each key. Key comparison is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        by_day: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, by_day)
        self._key = key

    def _combine(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("_batch"))
        )
        latest = (
            changes.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
        )
        return self._unchanged(snapshot, changes).unionByName(latest)

    def _unchanged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [
            snapshot[name].eqNullSafe(changes[name]) for name in self._key
        ]
        return snapshot.join(changes, join_condition, "anti")


class CounterTable(AppendTable):
    """A table whose batches increment or decrement per-key counters. Keys whose counters are all zero are dropped."""

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, counters: Sequence[str]
    ) -> None:
        super().__init__(
            spark,
            path,
            ", ".join([key_schema, *(f"{name} bigint" for name in counters)]),
        )
        self._counters = counters

    def _combine(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        key_columns = changes.drop("_batch", *self._counters).columns
        totals = (
            snapshot.unionByName(changes)
            .groupBy(*key_columns)
            .agg(*(F.sum(name).alias(name) for name in self._counters))
        )
        return totals.filter(sum(F.abs(name) for name in self._counters) > 0)
