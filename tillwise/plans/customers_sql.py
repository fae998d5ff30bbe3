"""Reference SQL for the customer queries."""

from tillwise.plans.shared_sql import (
    IS_CROSS_SELL,
    WITH_BASKETS,
    WITH_CART_OFFERS,
    WITH_RULES,
)

SEQUENTIAL_PATTERNS = f"""{WITH_BASKETS},
bought AS (
    SELECT DISTINCT customer_id, product_name, sold_at::DATE AS sold_on, count(DISTINCT customer_id) OVER () AS n
    FROM valid WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL),
followed(customer_id, n, steps, done_on) AS (
    SELECT DISTINCT customer_id, n, []::VARCHAR[], '-infinity'::DATE FROM bought
    UNION ALL
    SELECT f.customer_id, f.n, list_append(f.steps, b.product_name), min(b.sold_on)
    FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND b.sold_on > f.done_on
    WHERE len(f.steps) < 3 GROUP BY f.customer_id, f.n, f.steps, b.product_name
    QUALIFY count(*) OVER (PARTITION BY f.steps, b.product_name) >= 0.05 * f.n)
SELECT array_to_string(steps, ' > ') AS pattern, len(steps) AS num_steps, count(*) AS customers, count(*) / n AS support
FROM followed WHERE len(steps) > 1 GROUP BY steps, n"""

NEXT_BASKET_TRANSITIONS = f"""{WITH_BASKETS},
steps AS (
    SELECT products AS earlier, lead(products) OVER (PARTITION BY customer_id ORDER BY sold_at, basket) AS later
    FROM baskets WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL QUALIFY later IS NOT NULL),
starts AS (SELECT unnest(earlier) AS from_product, later FROM steps),
moves AS (
    SELECT from_product, to_product, count(*) AS transitions
    FROM (SELECT from_product, unnest(later) AS to_product FROM starts) GROUP BY ALL HAVING count(*) >= 5)
SELECT from_product, to_product, transitions, transitions / from_steps AS confidence,
    transitions / from_steps / (to_steps / (SELECT count(*) FROM steps)) AS lift
FROM moves
JOIN (SELECT from_product, count(*) AS from_steps FROM starts GROUP BY ALL) USING (from_product)
JOIN (SELECT to_product, count(*) AS to_steps FROM (SELECT unnest(later) AS to_product FROM steps) GROUP BY ALL)
    USING (to_product)"""

CHECKOUT_RECOMMENDATIONS = f"""{WITH_CART_OFFERS}
SELECT cart_id, rank, consequent AS product_name, confidence, lift FROM cart_offers WHERE rank <= 3"""

CUSTOMER_CROSS_SELL_TARGETS = f"""{WITH_RULES},
owned AS (SELECT DISTINCT customer_id, product_name FROM valid WHERE customer_id IS NOT NULL)
SELECT customer_id, consequent AS product_name, count(*) OVER (PARTITION BY customer_id, consequent) AS num_triggers,
    antecedent AS trigger_product, confidence, lift
FROM owned o JOIN rules ON antecedent = o.product_name AND {IS_CROSS_SELL}
WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_id = o.customer_id AND x.product_name = consequent)
QUALIFY row_number() OVER (PARTITION BY customer_id, consequent ORDER BY confidence DESC, antecedent) = 1"""

CROSS_SELL_REVENUE_GAP = f"""{WITH_RULES}
SELECT antecedent, consequent, confidence, antecedent_freq - freq AS missed_baskets, base_price,
    missed_baskets * confidence * base_price AS revenue_gap
FROM rules LEFT JOIN product_catalog ON product_name = consequent WHERE {IS_CROSS_SELL}"""
