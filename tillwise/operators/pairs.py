"""Count product pairs without materializing or shuffling the pairs of any single basket.

Pairs stream directly into each task's partial aggregate, and only the counts are shuffled. A long array would
still create quadratic work for one task, so it is first split into tiles that are distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    transform,
    try_element_at,
)

from tillwise.scratch import prepare_lookup_table

TILE_SIZE = 384


def count_within(
    sets: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Compute ``freq``, the row count or total ``weight``, for each pair ``product_a`` < ``product_b`` in ``items``.

    Items must be sorted and distinct. Passing ``longest``, the maximum array length, can avoid an extra scan.
    """
    return _count(explode_pairs(sets, longest), by, weight)


def explode_pairs(sets: DataFrame, longest: int | None = None) -> DataFrame:
    """Explode sorted ``items`` into one row per pair ``product_a`` < ``product_b``, for downstream aggregation."""
    tiles = _split_into_tiles(
        sets.withColumn("left", col("items")).withColumnRenamed("items", "right"),
        longest,
    )
    tiles = tiles.filter(get("left", 0) < try_element_at("right", lit(-1)))
    return _explode_tile_pairs(tiles).filter(col("product_a") < col("product_b"))


def count_cross_pairs(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``freq`` (row count or total ``weight``) per ``product_a`` in ``left`` and ``product_b`` in ``right``."""
    return _count(explode_cross_pairs(df), (), weight)


def count_frequent_pairs(sets: DataFrame, min_freq: int, longest: int) -> DataFrame:
    """Return the ``count_within`` pairs that meet ``min_freq``, for materialized sets of up to ``longest`` items.

    A frequent pair must occur in at least one set outside the ``min_freq - 1`` largest. If those are oversized,
    as when a till records all its sales on one receipt, their pairs are never generated. They are only used
    as a lookup to complete the counts of pairs from the other sets.
    """
    if min_freq == 1 or longest <= TILE_SIZE:
        return count_within(sets, longest=longest).filter(col("freq") >= min_freq)
    size = F.size("items")
    top_sizes = [
        row[0]
        for row in sets.select(size.alias("size")).orderBy(desc("size")).take(min_freq)
    ]
    size_threshold = max(top_sizes[-1], TILE_SIZE) if len(top_sizes) == min_freq else 0
    is_oversized = size > size_threshold
    inverted_index = prepare_lookup_table(
        sets.filter(is_oversized)
        .withColumn("holder", monotonically_increasing_id())
        .select("holder", explode("items").alias("product"))
        .groupBy("product")
        .agg(collect_list("holder"))
    )
    oversized_freq = coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    return (
        count_within(sets.filter(~is_oversized), longest=size_threshold)
        .join(inverted_index.toDF("product_a", "holders_a"), "product_a", "left")
        .join(inverted_index.toDF("product_b", "holders_b"), "product_b", "left")
        .select("product_a", "product_b", (col("freq") + oversized_freq).alias("freq"))
        .filter(col("freq") >= min_freq)
    )


def explode_cross_pairs(df: DataFrame, longest: int | None = None) -> DataFrame:
    """Explode the Cartesian product of ``left`` and ``right`` into ``product_a`` and ``product_b`` for aggregation."""
    return _explode_tile_pairs(_split_into_tiles(df, longest))


def _split_into_tiles(df: DataFrame, longest: int | None) -> DataFrame:
    if longest is not None and longest <= TILE_SIZE:
        return df
    needs_tiling = F.size("left").cast("long") * F.size("right") > TILE_SIZE**2
    tiles = (
        df.filter(needs_tiling)
        .withColumn("left", _explode_slices("left"))
        .withColumn("right", _explode_slices("right"))
    )
    # Use a fixed partition count, since AQE would coalesce tiles that are small in bytes but expensive to process.
    return df.filter(~needs_tiling).unionByName(
        tiles.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def _explode_slices(names: str) -> Column:
    starts = sequence(lit(1), F.size(names), lit(TILE_SIZE))
    return explode(transform(starts, lambda start: F.slice(names, start, TILE_SIZE)))


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("product_a", explode("left")).withColumn(
        "product_b", explode("right")
    )


def _count(pairs: DataFrame, by: Sequence[str], weight: str | None) -> DataFrame:
    return pairs.groupBy(*by, "product_a", "product_b").agg(
        (F.sum(weight) if weight else count("*")).alias("freq")
    )
