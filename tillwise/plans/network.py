"""Queries over the full product association graph, including products too rare for any rule."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.network.groups import communities, families
from tillwise.network.links import build_association_links
from tillwise.network.walks import pagerank, reach
from tillwise.plans.inputs import load_baskets


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components over reciprocal association edges."""
    return families(build_association_links(load_baskets(spark, data_dir)))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank, with edges weighted by lift."""
    return pagerank(build_association_links(load_baskets(spark, data_dir)))


def cross_sell_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products reachable from each product, with the minimum hop count and path confidence."""
    return reach(build_association_links(load_baskets(spark, data_dir)))


def placement_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that should be placed near each other."""
    return communities(build_association_links(load_baskets(spark, data_dir)))
