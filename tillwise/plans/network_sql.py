"""SQL equivalents of the network queries."""

from tillwise.plans.shared_sql import WITH_PAIRS

WITH_LINKS = f"""{WITH_PAIRS},
links AS (
    SELECT product_a AS src, product_b AS dst, freq AS shared, freq / freq_a AS confidence,
        freq * n / (freq_a * freq_b) AS lift
    FROM pairs WHERE freq >= 3 AND confidence >= 0.3 AND lift >= 1.2)"""

PRODUCT_FAMILIES = f"""{WITH_LINKS},
ties AS (SELECT src, dst FROM links INTERSECT SELECT dst, src FROM links),
kin(product_name, relative) AS (
    SELECT src, dst FROM ties UNION SELECT product_name, dst FROM kin JOIN ties ON src = relative)
SELECT product_name, min(relative) AS family, count(*) AS family_size FROM kin GROUP BY product_name"""

PRODUCT_PAGERANK = f"""{WITH_LINKS},
nodes AS (
    SELECT node, count(*) FILTER (node = dst) AS in_degree, count(*) FILTER (node = src) AS out_degree,
        count(*) OVER () AS n
    FROM (SELECT *, unnest([src, dst]) AS node FROM links) GROUP BY node),
choices AS (SELECT src, dst, lift / sum(lift) OVER (PARTITION BY src) AS chance FROM links),
walk(step, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, dst, followed + (1 - sum(followed) OVER ()) / count(*) OVER ()
    FROM (SELECT step, dst, 0.85 * sum(score * chance) AS followed
          FROM walk JOIN (SELECT * FROM choices UNION ALL SELECT node, node, 0 FROM nodes) ON src = node
          WHERE step < 200 GROUP BY step, dst))
SELECT node AS product_name, in_degree, out_degree, score FROM walk JOIN nodes USING (node) WHERE step = 200"""
