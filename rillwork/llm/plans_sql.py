"""DuckDB reference query for the contamination report. It compares every window directly, without fingerprinting."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, width, start, list(word) OVER (
        PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS run
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    )
),
hits AS (
    SELECT doc_id, item_id::varchar AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (run, width)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
