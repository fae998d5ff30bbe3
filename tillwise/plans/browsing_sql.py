"""Reference SQL for the rule browser queries."""

from tillwise.plans.shared_sql import (
    BY_LIFT,
    BY_LIFT_AND_CONFIDENCE,
    RULE,
    WITH_RULES,
    first,
)

_PASSES_FILTERS = """support >= coalesce(min_support, 0) AND confidence >= coalesce(min_confidence, 0)
    AND lift >= coalesce(min_lift, 0)"""

_SEARCHES = (
    f"rule_lookups JOIN rules ON list_contains(lhs, product_name) AND {_PASSES_FILTERS}"
)

ITEMSET_RANKINGS = f"""{WITH_RULES}
SELECT items, num_items, freq, support, row_number() OVER (ORDER BY freq DESC, items) AS support_position,
    row_number() OVER (ORDER BY num_items DESC, items) AS size_position
FROM itemsets"""

RULE_FILTER = f"""{WITH_RULES}
SELECT row_number() OVER (ORDER BY {BY_LIFT}) AS rank, {RULE}, count(*) OVER () AS shown_rules,
    (SELECT count(*) FROM rules) AS total_rules
FROM rules WHERE support >= 0.015 AND confidence >= 0.4 AND lift >= 1.5"""

RULE_FILTER_BOUNDS = f"""{WITH_RULES}
SELECT count(*) AS num_rules, max(support) AS max_support, greatest(max(lift), 1) AS max_lift FROM rules"""

RULE_SCATTER_GRID = f"""{WITH_RULES},
cells AS (
    SELECT *, floor(round(support * 1000, 9)) / 1000 AS s, floor(round(confidence * 50, 9)) / 50 AS c,
        floor(round(lift * 10, 9)) / 10 AS l, antecedent || ' → ' || consequent AS label
    FROM rules)
SELECT x_measure, y_measure, x, y, count(*) AS num_rules, first(label ORDER BY round(lift, 9) DESC, label) AS best_rule
FROM (SELECT 'support' AS x_measure, 'confidence' AS y_measure, s AS x, c AS y, lift, label FROM cells
      UNION ALL SELECT 'confidence', 'lift', c, l, lift, label FROM cells)
GROUP BY ALL"""

RULE_LOOKUP_COUNTS = f"""{WITH_RULES}
SELECT request_id, count(lift) AS shown_rules, max(lift) AS best_lift, (SELECT count(*) FROM rules) AS total_rules
FROM rule_lookups LEFT JOIN rules ON {_PASSES_FILTERS} GROUP BY request_id"""

RULE_LOOKUP_PAIRINGS = f"""{WITH_RULES}
SELECT request_id, rank, {RULE} FROM {first(10, BY_LIFT_AND_CONFIDENCE, _SEARCHES, per="request_id")}"""

# Add a small epsilon to match the half-up rounding of Java's formatter.
PRODUCT_PAIRINGS = f"""{WITH_RULES}
SELECT product_name, rank, {RULE},
    printf('%s → %s (support=%.3f, confidence=%.3f, lift=%.3f)', antecedent, consequent,
           support + 1e-13, confidence + 1e-13, lift + 1e-13) AS caption
FROM {first(10, BY_LIFT_AND_CONFIDENCE, "(SELECT *, unnest(lhs) AS product_name FROM rules)", per="product_name")}"""

SEARCHABLE_PRODUCTS = f"""{WITH_RULES}
SELECT items AS product_name, row_number() OVER (ORDER BY items) AS "position",
    (SELECT count(*) FROM rules WHERE list_contains(lhs, items)) AS num_rules
FROM itemsets WHERE num_items = 1"""

NETWORK_EDGES = f"""{WITH_RULES}
SELECT antecedent AS src, consequent AS dst, lift AS weight FROM {first(20, BY_LIFT, "rules")} WHERE len(lhs) = 1"""

NETWORK_NODES = f"""
SELECT product_name, count(*) FILTER (product_name = src) AS out_degree,
    count(*) FILTER (product_name = dst) AS in_degree
FROM (SELECT *, unnest([src, dst]) AS product_name FROM ({NETWORK_EDGES})) GROUP BY product_name"""
