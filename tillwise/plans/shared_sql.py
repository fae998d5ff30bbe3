"""Building blocks of the SQL statements that the queries are tested against, in DuckDB's dialect.

They favour plainness over speed. ``part`` separates sets of baskets that are mined apart, such as months.
"""

IS_VALID = """(trim(transaction_id, ' ') <> '' AND trim(product_name, ' ') <> ''
    AND quantity > 0 AND price > 0 AND NOT isnan(price))"""

REJECTION_REASON = """CASE
    WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'transaction_id'
    WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'product_name'
    WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
    WHEN coalesce(price, 0) <= 0 OR isnan(price) THEN 'price' END"""

RULE = "antecedent, consequent, support, confidence, lift"
BY_LIFT = "round(lift, 9) DESC, antecedent, consequent"
BY_LIFT_AND_CONFIDENCE = "round(lift, 9) DESC, confidence DESC, antecedent, consequent"
IS_CROSS_SELL = "len(lhs) = 1 AND confidence >= 0.3 AND lift >= 1.2"


def baskets(lines: str = "purchase_lines", part: str = "0", prefix: str = "") -> str:
    """The tables ``valid``, ``kept``, ``members`` (one row per basket and product) and ``baskets``."""
    return f"""
{prefix}valid AS (SELECT *, {part} AS part, timezone('UTC', "timestamp") AS sold_at FROM {lines} WHERE {IS_VALID}),
{prefix}kept AS (
    SELECT part, transaction_id AS basket, product_id, min(product_name) AS product FROM {prefix}valid GROUP BY ALL),
{prefix}members AS (SELECT DISTINCT part, basket, product FROM {prefix}kept),
{prefix}baskets AS (
    SELECT * FROM (SELECT part, basket, list(product ORDER BY product) AS products FROM {prefix}members GROUP BY ALL)
    JOIN (SELECT part, transaction_id AS basket, min(sold_at) AS sold_at, min(customer_id) AS customer_id
          FROM {prefix}valid GROUP BY ALL) USING (part, basket))"""


def build_patterns_ctes(
    members: str = "SELECT * FROM members",
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    min_freq: int = 1,
) -> str:
    """The tables ``itemsets``, ``all_rules`` and ``rules``, from ``part``, ``basket`` and ``product`` rows."""
    return f"""
mined(part, basket, product) AS ({members}),
frequent_members AS (
    SELECT * FROM mined JOIN (SELECT part, count(DISTINCT basket) AS n FROM mined GROUP BY part) USING (part)
    QUALIFY count(*) OVER (PARTITION BY part, product) >= greatest({min_freq}, {min_support} * n)),
occurrences(part, basket, n, names) AS (
    SELECT part, basket, n, [product] FROM frequent_members
    UNION ALL
    SELECT o.part, o.basket, o.n, list_append(o.names, m.product)
    FROM occurrences o JOIN frequent_members m ON m.part = o.part AND m.basket = o.basket AND m.product > o.names[-1]
    QUALIFY count(*) OVER (PARTITION BY o.part, o.names, m.product) >= greatest({min_freq}, {min_support} * o.n)),
itemsets AS (
    SELECT part, names, n, array_to_string(names, ', ') AS items, len(names) AS num_items, count(*) AS freq,
        count(*) / n AS support
    FROM occurrences GROUP BY part, names, n),
all_rules AS (
    SELECT u.part, a.names AS lhs, a.items AS antecedent, u.consequent, u.support, u.freq / a.freq AS confidence,
        u.freq * u.n / (a.freq * c.freq) AS lift, u.freq, a.freq AS antecedent_freq, c.freq AS consequent_freq, u.n
    FROM (SELECT *, unnest(names) AS consequent FROM itemsets) u
    JOIN itemsets a ON a.part = u.part AND a.names = list_filter(u.names, lambda x: x <> u.consequent)
    JOIN itemsets c ON c.part = u.part AND c.names = [u.consequent]),
rules AS (SELECT * FROM all_rules WHERE confidence >= {min_confidence})"""


def matches(members: str = "members") -> str:
    """The table ``matches``: each ``basket`` with the rules it triggers, and whether it ``bought`` the consequent."""
    return f"""
matches AS (
    SELECT held.basket, rules.*, m.product IS NOT NULL AS bought
    FROM (SELECT basket, lhs
          FROM (SELECT DISTINCT lhs, unnest(lhs) AS product FROM rules) JOIN {members} USING (product)
          GROUP BY basket, lhs HAVING count(*) = len(lhs)) held
    JOIN rules USING (lhs) LEFT JOIN {members} m ON m.basket = held.basket AND m.product = consequent)"""


def first(limit: int, order: str, rows: str, per: str = "") -> str:
    """The first ``limit`` of ``rows`` (a FROM clause) in ``order``, overall or ``per`` a column, with ``rank``."""
    partition = f"PARTITION BY {per}" if per else ""
    return f"(SELECT *, row_number() OVER ({partition} ORDER BY {order}) AS rank FROM {rows} QUALIFY rank <= {limit})"


def round_half_even_sql(value: str) -> str:
    """``value`` at four decimals, with halves, as written in decimal, going to the even digit."""
    return f"(round_even(round(({value}) * 10000, 7), 0) / 10000)"


WITH_BASKETS = f"WITH RECURSIVE {baskets()}"
WITH_RULES = f"{WITH_BASKETS}, {build_patterns_ctes()}"

WITH_CATEGORY_RULES = f"""{WITH_RULES},
categories AS (
    SELECT DISTINCT product, coalesce(category, 'Unknown') AS category
    FROM members LEFT JOIN product_catalog ON product_name = product),
category_rules AS (
    SELECT *,
        (SELECT string_agg(DISTINCT category, ', ' ORDER BY category) FROM categories
         WHERE list_contains(lhs, product)) AS antecedent_category,
        (SELECT category FROM categories WHERE product = consequent) AS consequent_category
    FROM rules),
category_links AS (
    SELECT antecedent_category, consequent_category, avg(confidence) AS avg_confidence, avg(lift) AS avg_lift,
        count(*) AS num_rules
    FROM category_rules WHERE antecedent_category <> consequent_category GROUP BY ALL)"""

WITH_PAIRS = f"""{WITH_BASKETS},
product_counts AS (SELECT product, count(*) AS freq, (SELECT count(*) FROM baskets) AS n FROM members GROUP BY product),
pairs AS (
    SELECT shared.*, a.freq AS freq_a, b.freq AS freq_b, a.n
    FROM (SELECT x.product AS product_a, y.product AS product_b, count(*) AS freq
          FROM members x JOIN members y ON x.basket = y.basket AND x.product <> y.product GROUP BY ALL) shared
    JOIN product_counts a ON a.product = product_a JOIN product_counts b ON b.product = product_b)"""

WITH_CART_OFFERS = f"""{WITH_RULES},
cart_offers AS (
    SELECT cart_id, consequent, confidence, lift,
        row_number() OVER (PARTITION BY cart_id ORDER BY round(lift, 9) DESC, confidence DESC, consequent) AS rank
    FROM (SELECT * FROM checkout_carts JOIN rules
              ON list_has_all(products, lhs) AND NOT list_contains(products, consequent)
          QUALIFY row_number() OVER (PARTITION BY cart_id, consequent ORDER BY {BY_LIFT_AND_CONFIDENCE}) = 1))"""

# A record is cut at its quotes. Commas separate fields only in every other piece, and an empty piece
# between two quoted ones is a doubled quote.
EXPORT_CTES = """
required AS (SELECT ['transaction_id', 'customer_id', 'timestamp', 'product_id', 'product_name', 'category',
                     'quantity', 'price'] AS wanted),
file_lines AS (
    SELECT *, list_filter(regexp_split_to_array(content, '\\r?\\n'), lambda x: x <> '') AS lines FROM export_files),
records AS (
    SELECT file_id, record_number, string_split(array_to_string(list_transform(pieces, lambda piece, i:
        CASE WHEN i % 2 = 0 THEN piece WHEN piece = '' AND i > 1 AND i < len(pieces) THEN '"'
             ELSE replace(piece, ',', chr(31)) END), ''), chr(31)) AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_number, string_split(unnest(lines), '"') AS pieces
          FROM file_lines)),
verdicts AS (
    SELECT *, greatest(coalesce(len(lines), 0) - 1, 0) AS data_rows,
        CASE WHEN content IS NULL THEN 'not_found' WHEN len(lines) = 0 THEN 'empty' WHEN len(lines) = 1 THEN 'no_rows'
             WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM (SELECT f.*, r.fields AS header,
              CASE WHEN r.fields IS NOT NULL THEN list_filter(wanted, lambda x: NOT list_contains(r.fields, x)) END
                  AS absent
          FROM required, file_lines f LEFT JOIN records r ON r.file_id = f.file_id AND r.record_number = 0)),
export_lines AS (
    SELECT file_id, record_number, v[1] AS transaction_id, v[2] AS customer_id,
        CASE WHEN regexp_full_match(v[3], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
             THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S')) END AS "timestamp",
        v[4] AS product_id, v[5] AS product_name, v[6] AS category,
        CASE WHEN regexp_full_match(v[7], '-?\\d+(\\.\\d+)?') THEN v[7]::DOUBLE END AS quantity,
        CASE WHEN regexp_full_match(v[8], '-?\\d+(\\.\\d+)?') THEN v[8]::DOUBLE END AS price
    FROM (SELECT file_id, record_number,
              list_transform(wanted, lambda x: nullif(fields[list_position(header, x)], '')) AS v
          FROM required, records JOIN verdicts USING (file_id) WHERE status = 'ok' AND record_number > 0))"""
