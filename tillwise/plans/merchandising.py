"""Queries for assortment and shelf planning: co-purchases, substitutes and product placement."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import copurchase, placement
from tillwise.plans.inputs import load_baskets, load_catalog
from tillwise.sources.tables import read_table


def pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket count, support and lift of every co-occurring product pair."""
    return copurchase.build_pair_table(load_baskets(spark, data_dir)).drop(
        "num_baskets"
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours by cosine similarity, even if it is too rare for any rule."""
    return copurchase.find_nearest_neighbours(load_baskets(spark, data_dir))


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: pairs of popular products in the same category with low lift."""
    return copurchase.find_substitutes(
        load_baskets(spark, data_dir), load_catalog(spark, data_dir)
    )


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support of each planned bundle, with no minimum support threshold."""
    return copurchase.measure_bundles(
        load_baskets(spark, data_dir), read_table(spark, data_dir, "planned_bundles")
    )


def anchor_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 products for a promotion, each adding the most basket coverage."""
    return placement.pick_anchors(load_baskets(spark, data_dir))


def shelf_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute frequent products evenly across twelve zones, keeping co-purchased products in the same zone."""
    return placement.arrange_shelves(load_baskets(spark, data_dir))
