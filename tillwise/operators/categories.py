"""Join products to the catalog and roll up baskets and rules to category level.

The catalog gets no join hint: Spark broadcasts it while its files are small and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tillwise.functions.sets import format_itemset
from tillwise.functions.validity import is_valid_line
from tillwise.operators.baskets import explode_baskets

UNKNOWN_CATEGORY = "Unknown"


def with_category(
    df: DataFrame, catalog: DataFrame, product_col: str = "product_name"
) -> DataFrame:
    """Add ``category`` from the catalog, joining on the exact product name in ``product_col``."""
    categories = catalog.select(col("product_name").alias(product_col), "category")
    return df.join(categories, product_col, "left").fillna(UNKNOWN_CATEGORY, "category")


def build_category_baskets(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build baskets whose ``items`` are the distinct categories of their products."""
    return _collect_category_sets(
        explode_baskets(baskets), catalog, ["transaction_id"], "items"
    )


def with_rule_categories(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each rule's formatted category sets as ``antecedent_category`` and ``consequent_category``."""
    exploded_rules = rules.withColumn("product_name", explode("antecedent"))
    rules = _collect_category_sets(
        exploded_rules, catalog, rules.columns, "antecedent_category"
    )
    return (
        with_category(rules, catalog, "consequent")
        .withColumnRenamed("category", "consequent_category")
        .withColumn("antecedent_category", format_itemset("antecedent_category"))
    )


def category_links(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean rule confidence and lift for each pair of different category sets."""
    return (
        with_rule_categories(
            rules.select("antecedent", "consequent", "confidence", "lift"), catalog
        )
        .filter(col("antecedent_category") != col("consequent_category"))
        .groupBy("antecedent_category", "consequent_category")
        .agg(
            avg("confidence").alias("avg_confidence"),
            avg("lift").alias("avg_lift"),
            count("*").alias("num_rules"),
        )
    )


def build_product_dimension(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one row per product sold, with sales metrics and a count of till-versus-catalog category conflicts."""
    catalog_categories = catalog.select(
        "product_name", col("category").alias("catalog_category")
    )
    conflict_count = when(
        col("category") != col("catalog_category"), col("num_lines")
    ).otherwise(0)
    sales_metrics = (
        _aggregate_by_till_category(lines)
        .join(catalog_categories, "product_name", "left")
        .groupBy("product_name", "catalog_category")
        .agg(
            F.sum("num_lines").alias("num_lines"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            _most_common_category().alias("till_category"),
            F.sum(conflict_count).alias("category_conflicts"),
        )
    )
    # Spark's two-stage distinct count also keys on the counted value, which reduces skew from best sellers.
    distinct_counts = (
        lines.filter(is_valid_line())
        .groupBy("product_name")
        .agg(
            count_distinct("transaction_id").alias("transactions"),
            count_distinct("product_id").alias("product_ids"),
        )
    )
    return sales_metrics.join(distinct_counts, "product_name").select(
        "product_name",
        "num_lines",
        "transactions",
        "product_ids",
        "min_price",
        "max_price",
        "till_category",
        col("catalog_category").isNotNull().alias("listed"),
        coalesce("catalog_category", lit(UNKNOWN_CATEGORY)).alias("catalog_category"),
        "category_conflicts",
    )


def _collect_category_sets(
    df: DataFrame, catalog: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return (
        with_category(df, catalog)
        .groupBy(*keys)
        .agg(sort_array(collect_set("category")).alias(output_col))
    )


def _aggregate_by_till_category(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_valid_line())
        .groupBy("product_name", "category")
        .agg(
            count("*").alias("num_lines"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _most_common_category() -> Column:
    sort_key = struct(-col("num_lines"), "category")
    return F.min(when(col("category").isNotNull(), sort_key))["category"]
