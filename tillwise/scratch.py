"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, struct
from pyspark.sql.types import DataType, StructField, StructType

from tillwise.errors import SettingError
from tillwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum size of a table that is broadcast to the executors.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 8

_checkpoint_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_spooled: list[str] = []

Materializer = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or _checkpoint_dirs.get(sc)
        or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if _checkpoint_dirs.get(sc) != checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
        _checkpoint_dirs[sc] = checkpoint_dir
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and return it with its lineage truncated. Intended for pattern tables."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def spool(frame: DataFrame, **read_as: DataType) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is several times smaller than a checkpoint and gives Spark its real size.

    Intended for tables that grow with purchase volume and for iterative self-joins. The files are deleted when
    Spark's JVM exits, or earlier by ``remove_spools``.

    Args:
        read_as: per-column type overrides applied on read; each must have the same physical representation.
    """
    path = new_scratch_path(frame.sparkSession, "spool")
    _spooled.append(path)
    frame.write.parquet(path)
    file_system, hadoop_path = files.get_fs_and_path(frame.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    fields = [
        StructField(field.name, read_as.get(field.name, field.dataType))
        for field in frame.schema
    ]
    return frame.sparkSession.read.schema(StructType(fields)).parquet(path)


def remove_spools(spark: SparkSession) -> None:
    """Delete the files ``spool`` wrote in this process. Call it last: DataFrames that read them become invalid."""
    while _spooled:
        file_system, hadoop_path = files.get_fs_and_path(spark, _spooled.pop())
        file_system.delete(hadoop_path, True)


def materialize_with_metrics(
    frame: DataFrame, store: Materializer = materialize, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named aggregates in the same pass.

    The metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    materialized_df = store(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    frame: DataFrame, store: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, store, rows=count("*"))
    return materialized_df, metrics["rows"]


def estimate_size_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``frame`` in bytes."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        frame.columns
    )
    return coalesce(F.sum(row_bytes), lit(0))


def apply_join_hint(frame: DataFrame, num_bytes: int) -> DataFrame:
    """Apply a join strategy hint based on the table's measured size.

    Tables up to ``MAX_BROADCAST_BYTES`` are broadcast. Larger ones use a sort-merge join, where adaptive
    query execution splits skewed partitions.
    """
    return frame.hint("broadcast" if num_bytes <= MAX_BROADCAST_BYTES else "merge")


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, estimate its size, and choose a strategy with ``apply_join_hint``."""
    materialized_df, metrics = materialize_with_metrics(
        frame, size=estimate_size_bytes(frame)
    )
    return apply_join_hint(materialized_df, metrics["size"])
