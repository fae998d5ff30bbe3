"""Queries that mine itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions import utc
from tillwise.operators.baskets import (
    build_cart_baskets,
    build_dated_baskets,
    valued_baskets,
)
from tillwise.operators.categories import build_category_baskets
from tillwise.operators.contrasts import detect_change_points
from tillwise.operators.frames import repartition_small_scan
from tillwise.operators.itemsets import mine_itemsets_per_group
from tillwise.operators.mining import mine
from tillwise.operators.quality import (
    find_closed_itemsets,
    derive_non_redundant_rules,
    sweep_thresholds,
)
from tillwise.operators.revenue import mine_high_revenue_itemsets
from tillwise.operators.rules import RULE_COLUMNS, derive_rules
from tillwise.operators.top_itemsets import top_itemsets_per_size
from tillwise.plans.inputs import (
    ITEMSET_COLUMNS,
    load_baskets,
    load_catalog,
    load_lines,
    load_and_mine_patterns,
    shown,
)
from tillwise.sources.tables import read_table
from tillwise.thresholds import (
    DEFAULT_THRESHOLDS,
    LONG_TAIL_THRESHOLDS,
    SLICE_THRESHOLDS,
    Thresholds,
)

# The first support and the last confidence are out of range, to show how invalid thresholds are reported.
SWEPT_SUPPORTS = (0, 0.005, 0.01, 0.02, 0.05, 1)
SWEPT_CONFIDENCES = (0, 0.2, 0.5, 1.1)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine all itemsets that meet the minimum support (1% by default)."""
    return shown(
        load_and_mine_patterns(spark, data_dir, thresholds).itemsets, *ITEMSET_COLUMNS
    )


def association_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine all rules that meet the thresholds, with their support, confidence and lift."""
    return shown(
        load_and_mine_patterns(spark, data_dir, thresholds).rules, *RULE_COLUMNS
    )


def fp_growth_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine association rules with MLlib's FP-Growth, as a cross-check of the default algorithm."""
    return shown(
        mine(load_baskets(spark, data_dir), thresholds, algorithm="fp-growth").rules,
        *RULE_COLUMNS
    )


def long_tail_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at 0.1% minimum support to include slow-moving products and larger itemsets."""
    return association_rules(spark, data_dir, LONG_TAIL_THRESHOLDS)


def cart_itemsets(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine frequent itemsets from checkout carts, whose product arrays may be null, empty or contain duplicates."""
    baskets = build_cart_baskets(
        repartition_small_scan(read_table(spark, data_dir, "checkout_carts"), "cart_id")
    )
    return shown(mine(baskets, thresholds).itemsets, *ITEMSET_COLUMNS)


def category_basket_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules at the catalog category level, so that infrequent products also contribute."""
    baskets = build_category_baskets(
        load_baskets(spark, data_dir), load_catalog(spark, data_dir)
    )
    return shown(mine(baskets, thresholds).rules, *RULE_COLUMNS)


def monthly_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = SLICE_THRESHOLDS
) -> DataFrame:
    """Mine rules per calendar month, including seasonal rules that mining a full year would miss."""
    baskets = build_dated_baskets(load_lines(spark, data_dir)).withColumn(
        "month_start", utc.month_start("sold_at")
    )
    itemsets = mine_itemsets_per_group(baskets, "month_start", thresholds)
    return shown(
        derive_rules(itemsets, thresholds.min_confidence, by=["month_start"]),
        "month_start",
        *RULE_COLUMNS
    )


def combination_change_points(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect the change point of each frequent multi-product itemset: the day its support rose or fell most."""
    return shown(
        detect_change_points(
            build_dated_baskets(load_lines(spark, data_dir)), thresholds
        )
    )


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closed itemsets at the long-tail thresholds, and flag those that are maximal."""
    closed_itemsets = find_closed_itemsets(
        load_and_mine_patterns(spark, data_dir, LONG_TAIL_THRESHOLDS).itemsets
    )
    return shown(closed_itemsets, *ITEMSET_COLUMNS, "maximal")


def non_redundant_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep only rules with higher confidence than every more general rule with the same consequent."""
    return shown(
        derive_non_redundant_rules(
            load_and_mine_patterns(spark, data_dir, thresholds).itemsets,
            thresholds.min_confidence,
        )
    )


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent itemsets of each size from 2 to 4, without requiring a support threshold."""
    return shown(
        top_itemsets_per_size(load_baskets(spark, data_dir)),
        "num_items",
        "rank",
        "items",
        "freq",
        "support",
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine multi-product itemsets that account for at least 0.2% of total revenue, whether frequent or not."""
    return shown(
        mine_high_revenue_itemsets(valued_baskets(load_lines(spark, data_dir)))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules over a grid of support and confidence thresholds, to help tune them."""
    return sweep_thresholds(
        load_baskets(spark, data_dir), SWEPT_SUPPORTS, SWEPT_CONFIDENCES
    )
