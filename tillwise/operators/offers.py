"""Generate cart and customer offers from association rules, and estimate their potential revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    struct,
)

from tillwise.functions.measures import round_for_comparison
from tillwise.functions.validity import is_valid_line
from tillwise.operators.containment import SetIndex
from tillwise.operators.frames import union_by_name, top_n
from tillwise.operators.rules import RULE_KEY, cross_sell_rules
from tillwise.scratch import prepare_lookup_table


def index_rules(rules: DataFrame) -> SetIndex:
    """Index rules by antecedent for matching against baskets. Build the index once and reuse it across carts."""
    measures = [
        "confidence",
        "lift",
        round_for_comparison("lift").alias("compared_lift"),
    ]
    return SetIndex(rules.select(*RULE_KEY, *measures), "antecedent")


def contains_consequent() -> Column:
    """Check whether a basket matched to a rule also contains the rule's consequent."""
    return array_contains("items", col("consequent"))


def recommend(carts: DataFrame, rule_index: SetIndex, limit: int = 3) -> DataFrame:
    """Return the top products to add to each cart, each with the measures of its strongest applicable rule."""
    # For a given consequent, lift is proportional to confidence, so both maxima come from the same rule.
    candidates = (
        _find_applicable_rules(carts, rule_index)
        .groupBy("cart_id", "product_name")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("compared_lift", "confidence", "lift")
            )
        )
    )
    recommendations = top_n(candidates, limit, _offer_sort_order(), by=["cart_id"])
    return recommendations.select(
        "cart_id", "rank", "product_name", "confidence", "lift"
    )


def select_best_offer(carts: DataFrame, rule_index: SetIndex) -> DataFrame:
    """Return exactly one row per cart, with its top recommendation as ``offer``, or nulls if no rule applies."""
    # Add a fallback row of nulls for every cart. It sorts last, so it is selected only if no rule applies.
    best_offers = top_n(
        union_by_name(
            [_find_applicable_rules(carts, rule_index), carts.select("cart_id")]
        ),
        1,
        _offer_sort_order(),
        by=["cart_id"],
    )
    return best_offers.select(
        "cart_id", col("product_name").alias("offer"), "confidence", "lift"
    )


def find_campaign_targets(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Find customers who bought the trigger product of a cross-sell rule but never its consequent.

    Purchases are filtered to rule products and deduplicated per customer before the shuffle. This avoids skew:
    even an account with a third of all lines is bounded by the number of products in the rules.
    """
    offers = prepare_lookup_table(
        cross_sell_rules(rules).select(
            "trigger_product", "consequent", "confidence", "lift"
        )
    )
    rule_products = offers.select(
        explode(array("trigger_product", "consequent")).alias("product_name")
    )
    customer_products = (
        lines.filter(is_valid_line() & col("customer_id").isNotNull())
        .join(rule_products, "product_name", "semi")
        .groupBy("customer_id")
        .agg(collect_set("product_name").alias("items"))
    )
    max_confidence_rule = F.min(
        struct(-col("confidence"), "trigger_product", "confidence", "lift")
    )
    return (
        customer_products.withColumn("trigger_product", explode("items"))
        .join(offers, "trigger_product")
        .filter(~contains_consequent())
        .groupBy("customer_id", col("consequent").alias("product_name"))
        .agg(count("*").alias("num_triggers"), max_confidence_rule.alias("best"))
        .select(
            "customer_id",
            "product_name",
            "num_triggers",
            "best.trigger_product",
            "best.confidence",
            "best.lift",
        )
    )


def estimate_revenue_gaps(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each cross-sell rule's potential list-price revenue from baskets that lack only its consequent."""
    prices = catalog.select(col("product_name").alias("consequent"), "base_price")
    return (
        cross_sell_rules(rules)
        .withColumn("missed_baskets", col("antecedent_freq") - col("freq"))
        .join(prices, "consequent", "left")
        .select(*RULE_KEY, "confidence", "missed_baskets", "base_price")
        .withColumn(
            "revenue_gap", col("missed_baskets") * col("confidence") * col("base_price")
        )
    )


def _find_applicable_rules(carts: DataFrame, rule_index: SetIndex) -> DataFrame:
    """Find rules whose antecedent is in a cart but whose consequent, returned as ``product_name``, is not."""
    matches = rule_index.match(
        carts.select("cart_id", array_compact("products").alias("items"))
    )
    applicable_rules = matches.filter(~contains_consequent()).drop(
        "items", "antecedent"
    )
    return applicable_rules.withColumnRenamed("consequent", "product_name")


def _offer_sort_order() -> list[Column]:
    return [desc("compared_lift"), desc("confidence"), col("product_name")]
