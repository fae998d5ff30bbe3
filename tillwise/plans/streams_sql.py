"""Reference SQL for the final results of the streaming queries, computed over the full tables."""

from tillwise.plans.shared_sql import (
    EXPORT_CTES,
    REJECTION_REASON,
    WITH_CART_OFFERS,
    WITH_RULES,
    baskets,
)

_WITH_FEED = f"WITH {baskets('line_feed')}"

STREAM_BASKETS = f"""{_WITH_FEED}
SELECT basket AS transaction_id, products AS items, len(products) AS num_items,
    (SELECT max(arrived_at) FROM valid WHERE valid.transaction_id = basket) AS last_arrived_at
FROM baskets"""

STREAM_QUALITY_MONITOR = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS hour_start, count(*) AS raw_rows,
    count(*) FILTER (reason = 'transaction_id') AS bad_transaction_id,
    count(*) FILTER (reason = 'product_name') AS bad_product_name,
    count(*) FILTER (reason = 'quantity') AS bad_quantity,
    count(*) FILTER (reason = 'price') AS bad_price,
    count(*) FILTER (reason IS NULL) AS valid_rows,
    count(*) FILTER (reason IS NULL AND arrived_at > "timestamp" + INTERVAL 1 HOUR) AS late_rows
FROM (SELECT *, {REJECTION_REASON} AS reason FROM line_feed) GROUP BY ALL"""

STREAM_PRODUCT_SUPPORT = f"""{_WITH_FEED},
windowed AS (
    SELECT sold_at::DATE - back::INT AS window_start, transaction_id, product_name
    FROM valid, range(7) days(back) WHERE sold_at IS NOT NULL)
SELECT window_start, product_name, freq, transactions, freq / transactions AS support
FROM (SELECT window_start, product_name, count(DISTINCT transaction_id) AS freq FROM windowed GROUP BY ALL)
JOIN (SELECT window_start, count(DISTINCT transaction_id) AS transactions FROM windowed GROUP BY ALL)
    USING (window_start)
WHERE freq >= 0.01 * transactions"""

STREAM_PAIR_COUNTS = f"""{_WITH_FEED}
SELECT a.product AS product_a, b.product AS product_b, count(*) AS freq,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product HAVING count(*) >= 2"""

STREAM_RULE_MONITOR = f"""{WITH_RULES}, {baskets("line_feed", prefix="live_")}
SELECT week_start, antecedent, consequent, triggered, confirmed, confirmed / triggered AS live_confidence,
    confidence AS mined_confidence, confirmed < 0.2 * triggered AS alert
FROM (SELECT date_trunc('week', sold_at)::DATE AS week_start, antecedent, consequent, confidence,
          count(*) AS triggered, count(*) FILTER (list_contains(products, consequent)) AS confirmed
      FROM live_baskets JOIN rules ON list_has_all(products, lhs) WHERE sold_at IS NOT NULL GROUP BY ALL)"""

STREAM_SHOPPING_TRIPS = f"""{_WITH_FEED},
gaps AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 30 MINUTE AS opens
    FROM valid WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL)
SELECT customer_id, min("timestamp") AS trip_start, max("timestamp") AS trip_end,
    count(DISTINCT transaction_id) AS transactions, count(DISTINCT product_name) AS num_items
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS trip FROM gaps)
GROUP BY customer_id, trip"""

STREAM_CHECKOUT_OFFERS = f"""{WITH_CART_OFFERS}
SELECT c.cart_id, consequent AS offer, confidence, lift
FROM checkout_carts c LEFT JOIN cart_offers o ON o.cart_id = c.cart_id AND rank = 1"""

STREAM_OFFER_CONVERSIONS = f"""{WITH_CART_OFFERS}, {baskets("line_feed", prefix="live_")}
SELECT cart_id, consequent AS offer, sale."timestamp" AS bought_at, sale.transaction_id,
    EXISTS (FROM valid WHERE customer_id = c.customer_id AND product_name = consequent) AS bought_before
FROM checkout_carts c JOIN cart_offers USING (cart_id)
LEFT JOIN live_valid sale ON sale.customer_id = c.customer_id AND sale.product_name = consequent
    AND sale."timestamp" >= requested_at AND sale."timestamp" < requested_at + INTERVAL 168 HOUR
WHERE rank = 1 AND c.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY sale."timestamp", sale.transaction_id) = 1"""

STREAM_EXPORT_INGEST = f"""WITH {EXPORT_CTES}
SELECT file_name, count(*) AS deliveries, count(*) FILTER (status <> 'ok') AS refused,
    count(*) FILTER (status = 'ok' AND nth = 1) AS loaded,
    coalesce(sum(data_rows) FILTER (status = 'ok' AND nth = 1), 0)::BIGINT AS loaded_rows,
    max(received_at) AS last_received_at
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, content) AS nth FROM verdicts) GROUP BY file_name"""
