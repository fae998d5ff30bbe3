"""SQL equivalents of the insight queries."""

from tillwise.plans.shared_sql import (
    BY_LIFT,
    BY_LIFT_AND_CONFIDENCE,
    IS_CROSS_SELL,
    RULE,
    WITH_CATEGORY_RULES,
    WITH_RULES,
    first,
)

TOP_PRODUCTS = f"""{WITH_RULES}
SELECT rank, items AS product_name, freq, support
FROM {first(15, "freq DESC, items", "itemsets WHERE num_items = 1")}"""

TOP_COMBINATIONS = f"""{WITH_RULES}
SELECT rank, items, num_items, freq, support FROM {first(15, "freq DESC, items", "itemsets WHERE num_items > 1")}"""

STRONG_ASSOCIATIONS = f"{WITH_RULES} SELECT rank, {RULE} FROM {first(15, BY_LIFT, 'rules WHERE lift > 1')}"

CROSS_SELL_OPPORTUNITIES = f"""{WITH_RULES}
SELECT rank, {RULE} FROM {first(15, BY_LIFT_AND_CONFIDENCE, f"rules WHERE {IS_CROSS_SELL}")}"""

CROSS_SELL_CHART = f"""{WITH_RULES}
SELECT rank, antecedent || ' → ' || consequent AS label, confidence, lift
FROM {first(15, BY_LIFT_AND_CONFIDENCE, "rules WHERE len(lhs) = 1")}"""

HIGH_LIFT_RULES = f"""{WITH_CATEGORY_RULES}
SELECT rank, {RULE}, antecedent_category, consequent_category FROM {first(15, BY_LIFT, "category_rules")}"""

CATEGORY_RELATIONSHIPS = f"""{WITH_CATEGORY_RULES}
SELECT rank, * EXCLUDE (rank)
FROM {first(15, "round(avg_lift, 9) DESC, antecedent_category, consequent_category", "category_links")}"""

CATEGORY_LIFT_HEATMAP = (
    f"{WITH_CATEGORY_RULES} SELECT * EXCLUDE (avg_confidence) FROM category_links"
)
