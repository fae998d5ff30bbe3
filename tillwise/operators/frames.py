"""Helpers to rank, number and combine DataFrames without shuffling a whole table to a single partition."""

import math
import statistics
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.scratch import Materializer, materialize, materialize_with_metrics, spool

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# A task can sort or aggregate about this many narrow rows, such as purchase lines, in a few hundred megabytes.
ROWS_PER_TASK = 2_000_000

# Skew detection: keys are hashed into buckets, and a bucket more than HOT_ROWS above the median has a hot key.
_KEY_BUCKETS = 4096
HOT_ROWS = 100_000


def top_n(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, overall or per ``by`` group, with a 1-based ``rank``.

    In both cases Spark applies the limit within each task before the shuffle, so skewed groups are safe.
    """
    if not by:
        df = df.orderBy(*order_by).limit(limit)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= limit).withColumn(
        "rank", col("rank").cast("long")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    store: Materializer = materialize,
) -> DataFrame:
    """Add a consecutive global row number, ordered by ``order_by``.

    Rows are range-sorted, materialized and numbered within each partition. Only the per-partition row counts
    go through a single task, which computes the offsets to broadcast.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    sorted_df, metrics = materialize_with_metrics(
        sorted_df, store, are_consecutive=F.max("_id") == count("*") - 1
    )
    if metrics["are_consecutive"]:
        return sorted_df.select(*df.columns, (col("_id") + start).alias(name))
    rows = sorted_df.withColumn("_partition", shiftright("_id", _ROW_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets = (
        rows.groupBy("_partition")
        .count()
        .select("_partition", preceding_rows.alias("_offset"))
    )
    row_number = col("_offset") + col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + start
    return rows.join(broadcast(offsets), "_partition").select(
        *df.columns, row_number.alias(name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def add_swapped_rows(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    """Emit each row twice in a single pass: once unchanged and once with ``column_pairs`` swapped."""
    swap_map = dict(column_pairs) | {right: left for left, right in column_pairs}
    swapped = struct(
        *(col(swap_map.get(name, name)).alias(name) for name in df.columns)
    )
    return df.select(inline(array(struct(*df.columns), swapped)))


def evaluate_once(value: Column) -> Column:
    """Make Spark evaluate ``value`` once per input row instead of once per exploded row or lambda call."""
    return explode_outer(array(value))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores, but only if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_by_row_count(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``num_rows`` to bound task size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(num_rows / ROWS_PER_TASK)), key)


def repartition_for_grouping(
    df: DataFrame, key: str, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the rows and apply ``repartition_by_row_count`` ahead of a high-cardinality aggregation by ``key``.

    By default Spark would sort or hash each scan task's whole input for a partial aggregation that barely shrinks it.
    Here only hot keys are reduced before the shuffle, using ``pre_aggregate``, which must not change the final result.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = statistics.median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_KEY_BUCKETS)
    )
    if hot_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + HOT_ROWS
    ]:
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(
            pre_aggregate(df.filter(bucket.isin(hot_buckets)))
        )
    return repartition_by_row_count(df, key, sum(bucket_sizes.values()))


def scan_with_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    num_blocks: float,
    kernel: Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    materializer: Callable[[DataFrame], DataFrame] = spool,
) -> DataFrame:
    """Hash ``lookup_df`` into blocks by ``key`` and run ``kernel`` over the partitions of ``df`` once per block.

    Choose ``num_blocks`` so that each block is small enough to broadcast. ``materializer`` must eagerly materialize
    each scan's output, because the block's broadcast is destroyed before the next one is created.
    """
    num_blocks = max(1, math.ceil(num_blocks))

    def scan_with_block(block_id: int) -> DataFrame:
        block = lookup_df.filter(pmod(xxhash64(key), lit(num_blocks)) == block_id)
        broadcast_block = df.sparkSession.sparkContext.broadcast(block.toArrow())
        materialized = materializer(
            df.mapInArrow(
                lambda batches: kernel(batches, broadcast_block.value), schema
            )
        )
        broadcast_block.destroy()
        return materialized

    return union_by_name(map(scan_with_block, range(num_blocks)))
