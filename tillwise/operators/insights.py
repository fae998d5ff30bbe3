"""Ranked insights for retailers. Every sort uses names as the final tiebreaker, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, lit

from tillwise.functions.measures import (
    by_freq,
    by_lift,
    by_lift_and_confidence,
    round_for_comparison,
    round_for_report,
    rule_label,
)
from tillwise.functions.sets import format_itemset
from tillwise.operators.categories import category_links
from tillwise.operators.frames import union_by_name, top_n
from tillwise.operators.rules import cross_sell_rules
from tillwise.thresholds import CROSS_SELL_MIN_CONFIDENCE, CROSS_SELL_MIN_LIFT

DEFAULT_TOP_N = 15

# The insight_type values of the published table, in output order.
FREQUENT_COMBINATION = "Frequent Combination"
STRONG_ASSOCIATION = "Strong Association"
CROSS_SELLING_OPPORTUNITY = "Cross-Selling Opportunity"
HIGH_LIFT_PAIR = "High Lift Pair"
CATEGORY_RELATIONSHIP = "Category-Level Relationship"


def rank_best_sellers(itemsets: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top single products by basket count."""
    return top_n(itemsets.filter(col("num_items") == 1), limit, by_freq())


def rank_combinations(itemsets: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top itemsets of two or more products by basket count."""
    return top_n(itemsets.filter(col("num_items") > 1), limit, by_freq())


def rank_rules_by_lift(rules: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top rules by lift."""
    return top_n(rules, limit, by_lift())


def rank_positive_rules(
    rules: DataFrame, limit: int = DEFAULT_TOP_N, lift_threshold: float = 1.0
) -> DataFrame:
    """Return the top rules by lift, keeping only those strictly above ``lift_threshold``."""
    return rank_rules_by_lift(rules.filter(col("lift") > lift_threshold), limit)


def rank_cross_sells(
    rules: DataFrame,
    limit: int = DEFAULT_TOP_N,
    min_confidence: float = CROSS_SELL_MIN_CONFIDENCE,
    min_lift: float = CROSS_SELL_MIN_LIFT,
) -> DataFrame:
    """Return the top single-antecedent rules that meet both thresholds, ordered by lift and then confidence."""
    return top_n(
        cross_sell_rules(rules, min_confidence, min_lift),
        limit,
        by_lift_and_confidence(),
    )


def rank_category_links(
    rules: DataFrame, catalog: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top pairs of different category sets by the mean lift of their rules."""
    order_by = [
        round_for_comparison("avg_lift").desc(),
        "antecedent_category",
        "consequent_category",
    ]
    return top_n(category_links(rules, catalog), limit, order_by)


def insight_table(
    itemsets: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Concatenate the five rankings into one table of ``insight_type``, ``detail``, ``metric`` and ``value``."""
    rule_detail = rule_label("->")
    category_detail = concat_ws(" -> ", "antecedent_category", "consequent_category")
    rankings = [
        (
            FREQUENT_COMBINATION,
            rank_combinations(itemsets, limit),
            format_itemset("items"),
            "support",
        ),
        (STRONG_ASSOCIATION, rank_positive_rules(rules, limit), rule_detail, "lift"),
        (
            CROSS_SELLING_OPPORTUNITY,
            rank_cross_sells(rules, limit),
            rule_detail,
            "confidence",
        ),
        (HIGH_LIFT_PAIR, rank_rules_by_lift(rules, limit), rule_detail, "lift"),
        (
            CATEGORY_RELATIONSHIP,
            rank_category_links(rules, catalog, limit),
            category_detail,
            "avg_lift",
        ),
    ]
    insights = union_by_name(
        ranked.select(
            (col("rank") + index * limit).alias("position"),
            lit(insight_type).alias("insight_type"),
            detail.alias("detail"),
            lit(metric).alias("metric"),
            round_for_report(metric).alias("value"),
        )
        for index, (insight_type, ranked, detail, metric) in enumerate(rankings)
    )
    return insights.repartition(1).sortWithinPartitions("position").drop("position")


def filter_insights_by_type(
    insights: DataFrame, insight_types: Sequence[str] | None = None
) -> DataFrame:
    """Filter to ``insight_types`` (all by default) and add ``type_count``, the number of rows per type."""
    if insight_types is not None:
        insights = insights.filter(col("insight_type").isin(list(insight_types)))
    return insights.withColumn(
        "type_count", count("*").over(Window.partitionBy("insight_type"))
    )


def count_insights_by_type(insights: DataFrame) -> DataFrame:
    """Return the row count per ``insight_type`` in the ``insights`` column."""
    return insights.groupBy("insight_type").agg(count("*").alias("insights"))
