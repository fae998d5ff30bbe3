"""Queries for customer purchase sequences and product recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillwise.operators import offers, sequences
from tillwise.operators.frames import repartition_small_scan
from tillwise.plans.inputs import (
    load_catalog,
    load_lines,
    load_and_mine_patterns,
    mine_and_save_rules,
    shown,
)
from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import read_table


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two or three products that at least 5% of customers buy in order, on different days."""
    patterns = sequences.mine_frequent_sequences(load_lines(spark, data_dir))
    return patterns.select(
        array_join("steps", " > ").alias("pattern"), "num_steps", "customers", "support"
    )


def next_basket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between each customer's consecutive baskets, with confidence and lift."""
    return sequences.count_basket_transitions(load_lines(spark, data_dir))


def checkout_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mined rules, reload them, and recommend up to three more products for every cart."""
    rules = mine_and_save_rules(
        spark, data_dir, output_dir or new_scratch_path(spark, "results")
    )
    carts = repartition_small_scan(
        read_table(spark, data_dir, "checkout_carts"), "cart_id"
    )
    return offers.recommend(carts, offers.index_rules(rules))


def customer_cross_sell_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaign targets: products a customer has never bought despite buying a cross-sell trigger product."""
    return offers.find_campaign_targets(
        load_lines(spark, data_dir), load_and_mine_patterns(spark, data_dir).rules
    )


def cross_sell_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cross-sell rule's potential revenue from baskets with its antecedent but not its consequent."""
    return shown(
        offers.estimate_revenue_gaps(
            load_and_mine_patterns(spark, data_dir).rules, load_catalog(spark, data_dir)
        )
    )
