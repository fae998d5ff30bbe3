"""Reference SQL for the end-to-end pipeline queries."""

from tillwise.plans.shared_sql import (
    BY_LIFT,
    BY_LIFT_AND_CONFIDENCE,
    EXPORT_CTES,
    IS_CROSS_SELL,
    RULE,
    WITH_CATEGORY_RULES,
    WITH_RULES,
    baskets,
    first,
    round_half_even_sql,
    build_patterns_ctes,
)

END_TO_END_ANALYSIS = f"""{WITH_RULES}
SELECT 0.01::DOUBLE AS min_support, 0.2::DOUBLE AS min_confidence,
    (SELECT count(*) FROM purchase_lines) AS raw_row_count,
    (SELECT count(*) FROM kept) AS clean_row_count,
    (SELECT count(*) FROM valid) - (SELECT count(*) FROM kept) AS duplicates_removed,
    (SELECT count(*) FROM baskets) AS num_transactions,
    (SELECT count(DISTINCT product) FROM members) AS num_unique_products,
    (SELECT count(*) FROM itemsets) AS num_frequent_itemsets,
    count(*) AS num_association_rules,
    {round_half_even_sql("avg(support)")} AS avg_support, {round_half_even_sql("avg(confidence)")} AS avg_confidence,
    {round_half_even_sql("avg(lift)")} AS avg_lift, {round_half_even_sql("max(lift)")} AS max_lift,
    count(*) FILTER (lift > 1) AS rules_with_lift_above_1
FROM rules"""

MINE_AND_SAVE_PATTERNS = f"{WITH_RULES} SELECT rank, {RULE} FROM {first(10, BY_LIFT_AND_CONFIDENCE, 'rules')}"

INSIGHTS_FROM_SAVED_RESULTS = f"""{WITH_CATEGORY_RULES},
lists(insight_type, detail, metric, exact) AS (
    SELECT 'Frequent Combination', items, 'support', support
    FROM {first(15, "freq DESC, items", "itemsets WHERE num_items > 1")}
    UNION ALL SELECT 'Strong Association', antecedent || ' -> ' || consequent, 'lift', lift
    FROM {first(15, BY_LIFT, "rules WHERE lift > 1")}
    UNION ALL SELECT 'Cross-Selling Opportunity', antecedent || ' -> ' || consequent, 'confidence', confidence
    FROM {first(15, BY_LIFT_AND_CONFIDENCE, f"rules WHERE {IS_CROSS_SELL}")}
    UNION ALL SELECT 'High Lift Pair', antecedent || ' -> ' || consequent, 'lift', lift
    FROM {first(15, BY_LIFT, "rules")}
    UNION ALL SELECT 'Category-Level Relationship', antecedent_category || ' -> ' || consequent_category,
        'avg_lift', avg_lift
    FROM {first(15, "round(avg_lift, 9) DESC, antecedent_category, consequent_category", "category_links")})
SELECT insight_type, detail, metric, {round_half_even_sql("exact")} AS value FROM lists"""

INSIGHT_BROWSER = f"""
SELECT *, count(*) OVER (PARTITION BY insight_type) AS type_count FROM ({INSIGHTS_FROM_SAVED_RESULTS})
WHERE insight_type IN ('Frequent Combination', 'Strong Association')"""

RULES_FROM_SAVED_ITEMSETS = (
    f"{WITH_RULES} SELECT {RULE} FROM all_rules WHERE confidence >= 0.1"
)

DASHBOARD_OVERVIEW = f"""{WITH_RULES}
SELECT count(DISTINCT nullif(transaction_id, '')) AS raw_transactions,
    count(DISTINCT nullif(product_name, '')) AS raw_products,
    (SELECT count(*) FROM baskets) AS clean_transactions,
    (SELECT count(DISTINCT product) FROM members) AS clean_products,
    (SELECT count(*) FROM itemsets) AS num_itemsets, (SELECT count(*) FROM rules) AS num_rules,
    0.01::DOUBLE AS min_support, 0.2::DOUBLE AS min_confidence
FROM purchase_lines"""

SUMMARY_PANEL_VALUES = f"""
SELECT name, value FROM (SELECT COLUMNS(*)::DOUBLE FROM ({END_TO_END_ANALYSIS}))
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))"""

SCALING_STUDY = f"""WITH RECURSIVE
shares(share) AS (VALUES (2), (10), (20), (100)),
ids AS (
    SELECT transaction_id, row_number() OVER (ORDER BY transaction_id) AS place, count(*) OVER () AS total
    FROM (SELECT DISTINCT transaction_id FROM purchase_lines WHERE trim(transaction_id, ' ') <> '')),
taken AS (
    SELECT * FROM purchase_lines JOIN ids USING (transaction_id) JOIN shares ON (place - 1) * 100 < share * total),
{baskets("taken", part="share")}, {build_patterns_ctes(min_freq=5)}
SELECT share::BIGINT AS share_percent,
    (SELECT count(DISTINCT transaction_id) FROM taken WHERE taken.share = s.share) AS dataset_size_transactions,
    (SELECT count(*) FROM taken WHERE taken.share = s.share) AS raw_row_count,
    (SELECT count(*) FROM baskets WHERE part = s.share) AS num_transactions_after_cleaning,
    (SELECT count(DISTINCT product) FROM members WHERE part = s.share) AS num_unique_products,
    (SELECT count(*) FROM itemsets WHERE part = s.share) AS num_frequent_itemsets,
    (SELECT count(*) FROM rules WHERE part = s.share) AS num_association_rules
FROM shares s"""

CSV_EXPORTS_TO_RULES = f"WITH RECURSIVE {EXPORT_CTES}, {baskets('export_lines')}, {build_patterns_ctes()} SELECT {RULE} FROM rules"

_SHOP_LINES = (
    "export_lines JOIN (SELECT file_id, file_name FROM export_files) USING (file_id)"
)

SHOP_RULE_COMPARISON = f"""WITH RECURSIVE {EXPORT_CTES},
{baskets(_SHOP_LINES, part="split_part(file_name, '_', 1)")}, {build_patterns_ctes(min_freq=5)},
per_shop AS (
    SELECT lhs, consequent, part, count(*) AS baskets, count(*) FILTER (list_has_all(products, lhs)) AS triggered,
        count(*) FILTER (list_contains(products, consequent)) AS buying,
        count(*) FILTER (list_has_all(products, lhs) AND list_contains(products, consequent)) AS confirmed
    FROM (SELECT DISTINCT lhs, consequent FROM rules), baskets GROUP BY ALL)
SELECT r.part AS shop, antecedent, r.consequent, support, confidence, lift,
    count(*) OVER (PARTITION BY r.lhs, r.consequent) AS shops_with_rule,
    sum(confirmed) / nullif(sum(triggered), 0) AS other_confidence,
    sum(confirmed) * sum(o.baskets) / nullif(sum(triggered) * sum(buying), 0) AS other_lift
FROM rules r LEFT JOIN per_shop o ON o.lhs = r.lhs AND o.consequent = r.consequent AND o.part <> r.part
GROUP BY r.part, r.lhs, antecedent, r.consequent, support, confidence, lift"""
