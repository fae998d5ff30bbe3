"""Queries for the rule browser's tables, filters, product search and network graph."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.network.links import compute_node_degrees
from tillwise.operators import browsing, lookups
from tillwise.operators.rules import RULE_COLUMNS
from tillwise.plans.inputs import (
    ITEMSET_COLUMNS,
    load_and_mine_patterns,
    format_ranked_rules,
    shown,
)
from tillwise.sources.tables import read_table


def itemset_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frequent itemsets by support and by size."""
    by_support = browsing.with_sort_position(
        load_and_mine_patterns(spark, data_dir).itemsets, "freq", "support_position"
    )
    by_size = browsing.with_sort_position(by_support, "num_items", "size_position")
    return shown(by_size, *ITEMSET_COLUMNS, "support_position", "size_position")


def rule_filter(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.015,
    min_confidence: float = 0.4,
    min_lift: float = 1.5,
) -> DataFrame:
    """Return the rules that meet all three thresholds, ranked by lift, with filtered and total rule counts."""
    table = browsing.build_rule_table(
        load_and_mine_patterns(spark, data_dir).rules,
        min_support,
        min_confidence,
        min_lift,
    )
    return format_ranked_rules(table, "shown_rules", "total_rules")


def rule_filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper bounds for the support and lift filters."""
    return browsing.filter_bounds(load_and_mine_patterns(spark, data_dir).rules)


def rule_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin rules so that the support-confidence and confidence-lift scatter plots scale to any number of rules."""
    return browsing.bin_rules_for_scatter(load_and_mine_patterns(spark, data_dir).rules)


def rule_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules that match each logged request's filters."""
    return lookups.count_matching_rules(
        read_table(spark, data_dir, "rule_lookups"),
        load_and_mine_patterns(spark, data_dir).rules,
    )


def rule_lookup_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten rules for each logged product search, applying that request's filters."""
    requests = read_table(spark, data_dir, "rule_lookups")
    return shown(
        lookups.search_rules_per_request(
            requests, load_and_mine_patterns(spark, data_dir).rules
        )
    )


def product_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute search results for each product: the top ten rules whose antecedent contains it, with captions."""
    pairings = browsing.search_all_products(
        load_and_mine_patterns(spark, data_dir).rules
    )
    return shown(pairings, "product_name", "rank", *RULE_COLUMNS, "caption")


def searchable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List searchable products with their sort position and number of matching rules."""
    patterns = load_and_mine_patterns(spark, data_dir)
    return browsing.list_search_options(patterns.itemsets, patterns.rules)


def network_edges(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the graph's edges: rules with a single-product antecedent among the top ``limit`` rules by lift."""
    return browsing.select_plot_edges(
        load_and_mine_patterns(spark, data_dir).rules, limit
    )


def network_nodes(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the graph's product nodes with their out-degree and in-degree."""
    return compute_node_degrees(network_edges(spark, data_dir, limit))
