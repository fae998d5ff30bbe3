"""The results of those corpus queries that SQL can state, in DuckDB's dialect. The tests compare the two."""

JACCARD_COMPONENTS = r"""WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place <= greatest(total - 3, 1)),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""
