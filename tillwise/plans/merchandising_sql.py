"""SQL equivalents of the merchandising queries."""

from tillwise.plans.shared_sql import WITH_BASKETS, WITH_PAIRS, first

PAIR_COOCCURRENCE = f"""{WITH_PAIRS}
SELECT product_a, product_b, freq, freq_a, freq_b, freq / n AS support, freq * n / (freq_a * freq_b) AS lift
FROM pairs WHERE product_a < product_b"""

SIMILAR_PRODUCTS = f"""{WITH_PAIRS},
neighbours AS (SELECT *, freq / sqrt(freq_a * freq_b) AS cosine FROM pairs WHERE freq >= 2)
SELECT product_a AS product_name, rank, product_b AS neighbour, freq AS shared_baskets, cosine
FROM {first(10, "round(cosine, 9) DESC, product_b", "neighbours", per="product_a")}"""

SUBSTITUTE_PAIRS = f"""{WITH_PAIRS},
popular AS (SELECT * FROM product_counts JOIN product_catalog ON product_name = product WHERE freq >= 0.005 * n)
SELECT a.product AS product_a, b.product AS product_b, a.category, coalesce(p.freq, 0) AS shared_baskets,
    a.freq * b.freq / a.n AS expected_baskets, shared_baskets / expected_baskets AS lift
FROM popular a JOIN popular b ON a.category = b.category AND a.product < b.product
LEFT JOIN pairs p ON p.product_a = a.product AND p.product_b = b.product
WHERE shared_baskets <= expected_baskets / 2"""

BUNDLE_SUPPORT = f"""{WITH_PAIRS},
bundles AS (SELECT bundle_id, coalesce(list_distinct(products), []) AS names FROM planned_bundles),
counted AS (
    SELECT bundle_id, len(names) AS num_items,
        CASE WHEN len(names) > 0 THEN (SELECT count(*) FROM baskets WHERE list_has_all(products, names)) END AS held,
        (SELECT count(*) FROM product_counts WHERE list_contains(names, product)) AS members_sold,
        (SELECT product(freq / n) FROM product_counts WHERE list_contains(names, product)) AS chance
    FROM bundles)
SELECT bundle_id, num_items, held AS freq, held / n AS support,
    CASE WHEN members_sold = num_items THEN held / n / chance END AS lift
FROM counted, (SELECT greatest(count(*), 1) AS n FROM baskets)"""

ANCHOR_ASSORTMENT = f"""{WITH_BASKETS},
picks(picked, new_baskets) AS (
    SELECT []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT list_append(picked, product), count(*)
    FROM (SELECT picked, unnest(products) AS product FROM picks JOIN baskets ON NOT list_has_any(products, picked))
    WHERE len(picked) < 20 GROUP BY picked, product
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, product) = 1)
SELECT *, reached_baskets / (SELECT count(*) FROM baskets) AS reached_share
FROM (SELECT len(picked) AS pick_number, picked[-1] AS product_name, new_baskets,
          (sum(new_baskets) OVER (ORDER BY len(picked)))::BIGINT AS reached_baskets
      FROM picks WHERE len(picked) > 0)"""
