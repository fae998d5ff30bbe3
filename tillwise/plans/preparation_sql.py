"""SQL equivalents of the preparation queries."""

from tillwise.plans.shared_sql import (
    EXPORT_CTES,
    IS_VALID,
    REJECTION_REASON,
    WITH_BASKETS,
)

PREPARE_BASKETS = f"""{WITH_BASKETS}
SELECT basket AS transaction_id, products AS items, len(products) AS num_items FROM baskets"""

CLEAN_LINES = f"""
SELECT * FROM purchase_lines WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY product_name,
    customer_id NULLS FIRST, "timestamp" NULLS FIRST, category NULLS FIRST, quantity, price) = 1"""

REJECTED_LINES = f"SELECT *, {REJECTION_REASON} AS reason FROM purchase_lines WHERE reason IS NOT NULL"

CLEANING_FUNNEL = f"""{WITH_BASKETS}
SELECT count(*) AS raw_row_count,
    count(*) FILTER (reason IN ('product_name', 'quantity', 'price', 'none')) AS after_transaction_id_validation,
    count(*) FILTER (reason IN ('quantity', 'price', 'none')) AS after_product_name_validation,
    count(*) FILTER (reason IN ('price', 'none')) AS after_quantity_validation,
    count(*) FILTER (reason = 'none') AS after_price_validation,
    (SELECT count(*) FROM valid) - (SELECT count(*) FROM kept) AS duplicates_removed,
    (SELECT count(*) FROM kept) AS clean_row_count,
    (SELECT count(*) FROM baskets) AS num_transactions,
    (SELECT count(DISTINCT product) FROM members) AS num_unique_products
FROM (SELECT coalesce({REJECTION_REASON}, 'none') AS reason FROM purchase_lines)"""

PRODUCT_DIMENSION = f"""{WITH_BASKETS},
till AS (
    SELECT product_name, first(category ORDER BY uses DESC, category) AS till_category
    FROM (SELECT product_name, category, count(*) AS uses FROM valid WHERE category IS NOT NULL GROUP BY ALL)
    GROUP BY product_name)
SELECT product_name, count(*) AS num_lines, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT v.product_id) AS product_ids, min(price) AS min_price, max(price) AS max_price, till_category,
    c.category IS NOT NULL AS listed, coalesce(c.category, 'Unknown') AS catalog_category,
    count(*) FILTER (v.category <> c.category) AS category_conflicts
FROM valid v LEFT JOIN product_catalog c USING (product_name) LEFT JOIN till USING (product_name)
GROUP BY product_name, till_category, c.category"""

PRODUCT_NAME_VARIANTS = f"""{WITH_BASKETS}
SELECT product_id, product_name, transactions, transactions / total AS share,
    count(*) OVER (PARTITION BY product_id) AS num_names,
    first(product_name) OVER (PARTITION BY product_id ORDER BY transactions DESC, product_name) AS main_name
FROM (SELECT product_id, product_name, count(DISTINCT transaction_id) AS transactions FROM valid GROUP BY ALL)
JOIN (SELECT product_id, count(DISTINCT transaction_id) AS total FROM valid GROUP BY ALL) USING (product_id)
QUALIFY num_names > 1"""

PRODUCT_MASTER = f"""{WITH_BASKETS},
sold AS (SELECT product_name, count(DISTINCT transaction_id) AS transactions FROM valid GROUP BY ALL),
spellings AS (
    SELECT DISTINCT product_id, product_name FROM valid
    WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ' || chr(9)) <> ''),
reached(origin, other) AS (
    SELECT product_name, product_name FROM sold
    UNION SELECT origin, b.product_name
    FROM reached JOIN spellings a ON a.product_name = other JOIN spellings b ON b.product_id = a.product_id),
masters AS (
    SELECT origin AS product_name, first(other ORDER BY transactions DESC, other) AS master_name
    FROM reached JOIN sold ON other = product_name GROUP BY origin)
SELECT product_name, transactions, master_name, num_names, num_ids, master_transactions
FROM sold JOIN masters USING (product_name) JOIN (
    SELECT master_name, count(DISTINCT product_name) AS num_names,
        count(DISTINCT product_id) FILTER (trim(product_id, ' ') <> '') AS num_ids,
        count(DISTINCT transaction_id) AS master_transactions
    FROM valid JOIN masters USING (product_name) GROUP BY ALL) USING (master_name)"""

RECEIPT_CONFLICTS = """
SELECT *, CASE WHEN timestamps < 2 THEN 'customer' WHEN customers < 2 THEN 'time' ELSE 'both' END AS conflict
FROM (SELECT transaction_id, count(*) AS num_lines, count(DISTINCT customer_id) AS customers,
          count(DISTINCT "timestamp") AS timestamps, min("timestamp") AS first_time, max("timestamp") AS last_time
      FROM purchase_lines WHERE trim(transaction_id, ' ') <> '' GROUP BY ALL)
WHERE customers > 1 OR timestamps > 1"""

CSV_EXPORT_VALIDATION = f"""WITH {EXPORT_CTES}
SELECT file_id, file_name, status, data_rows,
    CASE WHEN absent = [] THEN '' ELSE array_to_string(absent, ', ') END AS missing_columns
FROM verdicts"""

CSV_EXPORT_INGEST = f"WITH {EXPORT_CTES} SELECT * FROM export_lines"
