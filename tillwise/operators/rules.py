"""Association rules: a set of products, the antecedent, that predicts one other product, the consequent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, size

from tillwise.functions.measures import rule_measures
from tillwise.thresholds import CROSS_SELL_MIN_CONFIDENCE, CROSS_SELL_MIN_LIFT

RULE_KEY = ("antecedent", "consequent")
RULE_COLUMNS = (*RULE_KEY, "support", "confidence", "lift")
RULE_COUNTS = ("freq", "antecedent_freq", "consequent_freq", "num_baskets")


def derive_rules(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Derive all rules that meet ``min_confidence`` from a materialized table of frequent itemsets.

    Subsets of frequent itemsets are also frequent, so the table already has the antecedent and consequent counts.

    Returns:
        A DataFrame with the ``by`` columns, ``RULE_COLUMNS`` and the ``RULE_COUNTS`` used to compute the measures.
    """
    antecedents = itemsets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(col("num_items") == 1).select(
        *by, col("items")[0].alias("consequent"), col("freq").alias("consequent_freq")
    )
    return (
        itemsets.filter(col("num_items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(antecedents, [*by, "antecedent"])
        .join(consequents, [*by, "consequent"])
        .withColumns(rule_measures())
        .filter(col("confidence") >= min_confidence)
        .select(*by, *RULE_COLUMNS, *RULE_COUNTS)
    )


def filter_rules(
    rules: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
) -> DataFrame:
    """Filter rules by minimum support, confidence and lift. The defaults keep every rule."""
    thresholds = {
        "support": min_support,
        "confidence": min_confidence,
        "lift": min_lift,
    }
    for measure, threshold in thresholds.items():
        rules = rules.filter(col(measure) >= threshold)
    return rules


def one_product_rules(rules: DataFrame) -> DataFrame:
    """Return rules with a single-product antecedent, adding that product as ``trigger_product``."""
    return rules.filter(size("antecedent") == 1).withColumn(
        "trigger_product", col("antecedent")[0]
    )


def cross_sell_rules(
    rules: DataFrame,
    min_confidence: float = CROSS_SELL_MIN_CONFIDENCE,
    min_lift: float = CROSS_SELL_MIN_LIFT,
) -> DataFrame:
    """Return rules with a single-product antecedent that meet the cross-sell confidence and lift thresholds."""
    return one_product_rules(
        filter_rules(rules, min_confidence=min_confidence, min_lift=min_lift)
    )
