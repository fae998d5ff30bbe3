"""SQL equivalents of the maintenance queries, written as full recomputations."""

from tillwise.plans.preparation_sql import CLEAN_LINES
from tillwise.plans.shared_sql import IS_VALID, baskets, build_patterns_ctes

_OLD = "SELECT 'old' AS age, * FROM purchase_lines"
_FEED = "SELECT 'new' AS age, * EXCLUDE (delivery_id, arrived_at) FROM line_feed"
_OLD_AND_FEED = f"({_OLD} UNION ALL {_FEED})"
_OLD_AND_POOLED = (
    f"({_OLD} UNION ALL {_FEED} UNION ALL SELECT 'new', * FROM purchase_lines)"
)

CLEAN_LINES_UPSERT = f"""
SELECT transaction_id, product_id, product_name, quantity, price, delivery_id,
    CASE WHEN delivery_id IS NULL THEN 'kept' WHEN count(*) OVER key > count(delivery_id) OVER key THEN 'updated'
         ELSE 'inserted' END AS action
FROM (({CLEAN_LINES}) UNION ALL BY NAME (SELECT * FROM line_feed WHERE {IS_VALID}))
WINDOW key AS (PARTITION BY transaction_id, product_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id, product_id
                           ORDER BY arrived_at DESC NULLS LAST, delivery_id DESC) = 1"""

INCREMENTAL_ITEMSET_REFRESH = f"""WITH RECURSIVE {baskets(_OLD_AND_POOLED, part="age")}, {build_patterns_ctes()}
SELECT items, num_items,
    (SELECT count(*) FROM baskets WHERE part = 'old' AND list_has_all(products, names)) AS old_freq,
    (SELECT count(*) FROM baskets WHERE part = 'new' AND list_has_all(products, names)) AS new_freq,
    CASE ages WHEN ['new'] THEN 'entered' WHEN ['old'] THEN 'left' ELSE 'stayed' END AS status
FROM (SELECT names, items, num_items, list(part) AS ages FROM itemsets GROUP BY ALL)"""

RULE_TABLE_MERGE = f"""WITH RECURSIVE {baskets(_OLD_AND_FEED, part="age")}, {build_patterns_ctes(min_freq=5)}
SELECT antecedent, consequent,
    CASE list(part) WHEN ['new'] THEN 'insert' WHEN ['old'] THEN 'delete' ELSE 'update' END AS action,
    max(confidence) FILTER (part = 'old') AS old_confidence, max(lift) FILTER (part = 'old') AS old_lift,
    max(confidence) FILTER (part = 'new') AS new_confidence, max(lift) FILTER (part = 'new') AS new_lift
FROM rules GROUP BY lhs, antecedent, consequent"""
