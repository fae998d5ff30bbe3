"""SQL equivalents of the mining queries."""

from tillwise.plans.shared_sql import (
    RULE,
    WITH_BASKETS,
    WITH_RULES,
    build_patterns_ctes,
)

_WITH_LONG_TAIL = (
    f"{WITH_BASKETS}, {build_patterns_ctes(min_support=0.001, min_freq=5)}"
)

_CART_MEMBERS = """
SELECT DISTINCT 0, cart_id, name FROM (SELECT cart_id, unnest(products) AS name FROM checkout_carts)
WHERE trim(name, ' ') <> ''"""

_CATEGORY_MEMBERS = """
SELECT DISTINCT 0, basket, coalesce(category, 'Unknown')
FROM members LEFT JOIN product_catalog ON product_name = product"""

_MONTHLY_MEMBERS = """
SELECT date_trunc('month', sold_at)::DATE, basket, unnest(products) FROM baskets WHERE sold_at IS NOT NULL"""

FREQUENT_ITEMSETS = f"{WITH_RULES} SELECT items, num_items, freq, support FROM itemsets"

ASSOCIATION_RULES = f"{WITH_RULES} SELECT {RULE} FROM rules"

FP_GROWTH_RULES = ASSOCIATION_RULES

LONG_TAIL_RULES = f"{_WITH_LONG_TAIL} SELECT {RULE} FROM rules"

CART_ITEMSETS = f"WITH RECURSIVE {build_patterns_ctes(_CART_MEMBERS)} SELECT items, num_items, freq, support FROM itemsets"

CATEGORY_BASKET_RULES = (
    f"{WITH_BASKETS}, {build_patterns_ctes(_CATEGORY_MEMBERS)} SELECT {RULE} FROM rules"
)

MONTHLY_RULES = f"""{WITH_BASKETS}, {build_patterns_ctes(_MONTHLY_MEMBERS, min_freq=5)}
SELECT part AS month_start, {RULE} FROM rules"""

CLOSED_AND_MAXIMAL_ITEMSETS = f"""{_WITH_LONG_TAIL}
SELECT items, num_items, freq, support, NOT EXISTS (SELECT 1 FROM all_rules WHERE lhs = names) AS maximal
FROM itemsets WHERE NOT EXISTS (SELECT 1 FROM all_rules WHERE lhs = names AND confidence = 1)"""

NON_REDUNDANT_RULES = f"""{WITH_RULES}
SELECT {RULE}, confidence - baseline AS improvement
FROM (SELECT *, greatest(consequent_freq / n, (
          SELECT max(s.confidence) FROM all_rules s
          WHERE s.consequent = r.consequent AND len(s.lhs) < len(r.lhs) AND list_has_all(r.lhs, s.lhs))) AS baseline
      FROM rules r)
WHERE confidence > baseline"""

HIGH_REVENUE_ITEMSETS = f"""{WITH_BASKETS},
sold AS (
    SELECT basket, product, max(quantity * price) AS value
    FROM members JOIN valid ON transaction_id = basket AND product_name = product GROUP BY ALL),
total AS (SELECT sum(value) AS total FROM sold),
placed AS (
    SELECT *, sum(value) OVER (PARTITION BY basket ORDER BY place DESC) AS onwards
    FROM sold JOIN (SELECT product, row_number() OVER (ORDER BY count(*), product) AS place FROM sold GROUP BY product)
        USING (product), total),
grown(basket, names, place, earned) AS (
    SELECT basket, []::VARCHAR[], 0::BIGINT, 0::DOUBLE FROM baskets
    UNION ALL
    SELECT g.basket, list_append(g.names, p.product), p.place, g.earned + p.value
    FROM grown g JOIN placed p ON p.basket = g.basket AND p.place > g.place
    WINDOW same_set AS (PARTITION BY g.names, p.product)
    QUALIFY count(*) OVER same_set >= 5 AND sum(g.earned + p.onwards) OVER same_set >= 0.00199 * p.total)
SELECT array_to_string(list_sort(names), ', ') AS items, len(names) AS num_items, count(*) AS freq,
    sum(earned) AS revenue, sum(earned) / total AS revenue_share
FROM grown, total WHERE len(names) > 1 GROUP BY names, total HAVING sum(earned) >= 0.002 * total"""

THRESHOLD_SWEEP = f"""{WITH_BASKETS}, {build_patterns_ctes(min_support=0.005)}
SELECT row_number() OVER (ORDER BY s, c) AS setting, s AS min_support, c AS min_confidence, accepted,
    CASE WHEN accepted THEN (SELECT count(*) FROM itemsets WHERE support >= s) END AS num_itemsets,
    CASE WHEN accepted THEN (SELECT count(*) FROM all_rules WHERE support >= s AND confidence >= c) END AS num_rules
FROM (SELECT s, c, s > 0 AND s <= 1 AND c BETWEEN 0 AND 1 AS accepted
      FROM unnest([0, 0.005, 0.01, 0.02, 0.05, 1]::DOUBLE[]) a(s), unnest([0, 0.2, 0.5, 1.1]::DOUBLE[]) b(c))"""

COMBINATION_CHANGE_POINTS = f"""{WITH_BASKETS},
dated AS (SELECT basket, products, sold_at::DATE AS day FROM baskets WHERE sold_at IS NOT NULL),
{build_patterns_ctes("SELECT members.* FROM members JOIN dated USING (basket)")},
splits AS (
    SELECT names, day, sum(hits) OVER earlier / sum(total) OVER earlier AS support_before,
        (freq - sum(hits) OVER earlier) / (n - sum(total) OVER earlier) AS support_after,
        sum(total) OVER earlier / n AS w, abs(support_after - support_before) * sqrt(w * (1 - w)) AS score
    FROM (SELECT names, freq, n, day, count(*) AS total, count(*) FILTER (list_has_all(products, names)) AS hits
          FROM itemsets, dated GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY names ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT items, day AS change_day, support_before, support_after, score
FROM itemsets i LEFT JOIN splits s ON s.names = i.names AND score IS NOT NULL WHERE num_items > 1
QUALIFY row_number() OVER (PARTITION BY i.names ORDER BY round(score, 9) DESC, day) = 1"""
