"""Queries that rank the mined patterns for retailers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import insights
from tillwise.operators.browsing import build_cross_sell_bars
from tillwise.operators.categories import category_links, with_rule_categories
from tillwise.operators.mining import mine_products
from tillwise.plans.inputs import (
    ITEMSET_COLUMNS,
    load_baskets,
    load_catalog,
    load_and_mine_patterns,
    format_ranked_rules,
    shown,
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 frequent products by basket count."""
    ranked_products = insights.rank_best_sellers(
        mine_products(load_baskets(spark, data_dir))
    )
    return ranked_products.select(
        "rank", col("items")[0].alias("product_name"), "freq", "support"
    )


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 frequent multi-product itemsets by basket count."""
    return shown(
        insights.rank_combinations(load_and_mine_patterns(spark, data_dir).itemsets),
        "rank",
        *ITEMSET_COLUMNS
    )


def strong_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rules by lift, keeping only those with lift above 1."""
    return format_ranked_rules(
        insights.rank_positive_rules(load_and_mine_patterns(spark, data_dir).rules)
    )


def cross_sell_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 single-antecedent rules with high confidence and lift."""
    return format_ranked_rules(
        insights.rank_cross_sells(load_and_mine_patterns(spark, data_dir).rules)
    )


def cross_sell_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 15 single-antecedent rules for a bar chart, applying only the mining thresholds."""
    return build_cross_sell_bars(load_and_mine_patterns(spark, data_dir).rules)


def high_lift_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rules by lift, with their antecedent and consequent categories."""
    ranked_rules = with_rule_categories(
        insights.rank_rules_by_lift(load_and_mine_patterns(spark, data_dir).rules),
        load_catalog(spark, data_dir),
    )
    return format_ranked_rules(
        ranked_rules, "antecedent_category", "consequent_category"
    )


def category_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 pairs of different category sets by mean rule lift."""
    ranked_links = insights.rank_category_links(
        load_and_mine_patterns(spark, data_dir).rules, load_catalog(spark, data_dir)
    )
    return ranked_links.select(
        "rank",
        "antecedent_category",
        "consequent_category",
        "avg_confidence",
        "avg_lift",
        "num_rules",
    )


def category_lift_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lift for each pair of different category sets linked by a rule, one row per heatmap cell."""
    return category_links(
        load_and_mine_patterns(spark, data_dir).rules, load_catalog(spark, data_dir)
    ).drop("avg_confidence")
