"""Input loading and output formatting helpers shared by most queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sets import format_itemset
from tillwise.operators.baskets import build_baskets
from tillwise.operators.mining import Patterns, mine
from tillwise.operators.rules import RULE_COLUMNS
from tillwise.sources.results import ResultsFolder
from tillwise.sources.tables import read_table
from tillwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

ITEMSET_COLUMNS = ("items", "num_items", "freq", "support")

# Models and backtests train on data before this date and are evaluated on the rest.
HOLDOUT_START = dt.date(2025, 10, 1)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase lines from ``data_dir``."""
    return read_table(spark, data_dir, "purchase_lines")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog from ``data_dir``."""
    return read_table(spark, data_dir, "product_catalog")


def load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baskets from the purchase lines in ``data_dir``."""
    return build_baskets(load_lines(spark, data_dir))


def load_and_mine_patterns(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Patterns:
    """Mine frequent itemsets and association rules from the purchase lines in ``data_dir``."""
    return mine(load_baskets(spark, data_dir).select("items"), thresholds)


def mine_and_save_rules(
    spark: SparkSession, data_dir: str, results_dir: str
) -> DataFrame:
    """Mine the purchase lines, save the model to ``results_dir``, and return the reloaded rules."""
    patterns = load_and_mine_patterns(spark, data_dir)
    return ResultsFolder(spark, results_dir).save_model(
        patterns.itemsets, patterns.rules
    )[1]


def shown(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), formatting ``items`` and ``antecedent`` as strings."""
    set_columns = ("items", "antecedent")
    return df.select(
        *(
            format_itemset(name).alias(name) if name in set_columns else name
            for name in columns or df.columns
        )
    )


def format_ranked_rules(rules: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``rank``, the formatted rule with its metrics, and any ``extra_columns``."""
    return shown(rules, "rank", *RULE_COLUMNS, *extra_columns)
