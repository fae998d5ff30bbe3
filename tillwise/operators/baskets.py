"""Aggregate purchase lines into baskets: one sorted set of product names per transaction.

A *label* is a product id paired with a name it was scanned under. Each transaction keeps the smallest name
per product id. Collecting distinct labels deduplicates and groups in a single shuffle. Map-side aggregation
also limits skew: even a transaction id that appears on a third of all lines yields no more labels than the
catalog contains.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    negate,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillwise import scratch
from tillwise.functions.sets import min_per_key
from tillwise.functions.validity import has_text, is_valid_line
from tillwise.kernels.itemsets import filter_basket_items
from tillwise.operators.frames import repartition_for_grouping


def collect_labels(condition: Column | None = None) -> Column:
    """Return an aggregate that collects a transaction's distinct labels, optionally filtered by ``condition``."""
    label = struct("product_id", "product_name")
    return collect_set(label if condition is None else when(condition, label))


def deduplicate_labels(labels: Column) -> Column:
    """Keep the label with the smallest name for each product id. Most transactions have no duplicates."""
    return min_per_key(labels, "product_id")


def labels_to_items(labels: Column) -> Column:
    """Return the sorted, distinct product names of the deduplicated labels."""
    return sort_array(array_distinct(deduplicate_labels(labels)["product_name"]))


def aggregate_baskets(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Build baskets with additional named aggregates over each transaction's valid lines."""
    return (
        lines.filter(is_valid_line())
        .groupBy("transaction_id")
        .agg(
            collect_labels().alias("_labels"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .select(
            "transaction_id",
            labels_to_items(col("_labels")).alias("items"),
            *aggregates
        )
    )


def build_baskets(lines: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and ``items`` for every transaction with a valid line."""
    return aggregate_baskets(lines)


def build_dated_baskets(lines: DataFrame) -> DataFrame:
    """Build baskets with ``sold_at``, the earliest timestamp of their valid lines, or null if there is none."""
    return aggregate_baskets(lines, sold_at=F.min("timestamp"))


def valued_baskets(lines: DataFrame) -> DataFrame:
    """Build dated baskets with ``values``, each item's maximum line amount (quantity times price) over valid lines."""
    labels, sold = col("labels"), col("sold")
    # Values are negated for sorting, so the minimum entry per name is the one with the highest value.
    max_value_entries = min_per_key(
        arrays_zip("labels.product_name", "labels.negated"), "product_name"
    )
    retained_entries = F.filter(
        sold, lambda entry: ~array_contains("displaced", entry.product_name)
    )
    key_cols = ["transaction_id", "product_id", "product_name"]
    line_values = lines.filter(is_valid_line()).select(
        *key_cols,
        (-col("price") * col("quantity")).alias("negated"),
        col("timestamp").alias("sold_at")
    )

    def aggregate_by_label(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(F.min(name).alias(name) for name in ("negated", "sold_at"))
        )

    return (
        repartition_for_grouping(line_values, "transaction_id", aggregate_by_label)
        .groupBy("transaction_id")
        .agg(
            collect_list(struct("product_id", "product_name", "negated")).alias(
                "labels"
            ),
            F.min("sold_at").alias("sold_at"),
        )
        .withColumn(
            "displaced",
            array_except(labels.product_name, deduplicate_labels(labels).product_name),
        )
        .withColumn("sold", max_value_entries)
        .withColumn(
            "sold",
            sort_array(when(size("displaced") == 0, sold).otherwise(retained_entries)),
        )
        .select(
            "transaction_id",
            sold.product_name.alias("items"),
            transform(sold.negated, negate).alias("values"),
            "sold_at",
        )
    )


def basket_value() -> Column:
    """Return the sum of a basket's ``values``."""
    return aggregate("values", lit(0.0), lambda total, value: total + value)


def build_cart_baskets(carts: DataFrame) -> DataFrame:
    """Build ``items`` from existing ``products`` arrays, dropping blank names and any carts left empty."""
    items = sort_array(array_distinct(F.filter("products", has_text)))
    return carts.filter(exists("products", has_text)).select(items.alias("items"))


def to_signed_deltas(changed_baskets: DataFrame, *columns: str) -> DataFrame:
    """Emit ``items`` and ``columns`` twice per changed basket: current values with ``sign`` 1, ``old_*`` with -1."""
    versions = (
        struct(
            *(col(prefix + name).alias(name) for name in ("items", *columns)),
            lit(sign).alias("sign")
        )
        for prefix, sign in (("", 1), ("old_", -1))
    )
    return changed_baskets.select(inline(array(*versions)))


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and product, replacing ``items`` with ``product_name``."""
    return baskets.withColumn("product_name", explode("items")).drop("items")


def product_counts(baskets: DataFrame, min_freq: int = 1) -> DataFrame:
    """Return ``product_name`` and ``freq`` (basket count) for products in at least ``min_freq`` baskets."""
    counts = (
        explode_baskets(baskets).groupBy("product_name").agg(count("*").alias("freq"))
    )
    return counts.filter(col("freq") >= min_freq)


def restricted_to(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Filter each basket's sorted ``items`` to the values in the single-column DataFrame ``products``.

    Baskets may become empty. Uses a broadcast lookup if ``products`` is small enough, and a join otherwise.
    """
    products = products.toDF("product").distinct()
    products, metrics = scratch.materialize_with_metrics(
        products, size=scratch.estimate_size_bytes(products)
    )
    if metrics["size"] > scratch.MAX_BROADCAST_BYTES:
        indexed_baskets = scratch.spool(
            baskets.withColumn("_row", monotonically_increasing_id())
        )
        matched_items = indexed_baskets.select(
            "_row", explode("items").alias("product")
        ).join(products, "product")
        items_by_row = matched_items.groupBy("_row").agg(
            sort_array(collect_list("product")).alias("_left")
        )
        indexed_baskets = indexed_baskets.join(items_by_row, "_row", "left").withColumn(
            "items", coalesce("_left", array())
        )
        return indexed_baskets.select(baskets.columns)

    broadcast_products = baskets.sparkSession.sparkContext.broadcast(
        products.toArrow()["product"].combine_chunks()
    )

    @arrow_udf(ArrayType(baskets.schema["items"].dataType.elementType))
    def filter_items(items: pa.Array) -> pa.Array:
        return filter_basket_items(items, broadcast_products.value)

    return baskets.withColumn("items", filter_items("items"))
