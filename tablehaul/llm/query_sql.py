"""Brute-force DuckDB SQL reference implementations of two corpus reports. Suitable only for small tables."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words), 2)), lambda place: concat_ws(' ', words[place], words[place + 1]))
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS size
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared.size >= 80 * (one.size + other.size - shared.size)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
        AS both_tables(is_item, id, text)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first, unnest(
        list_transform(range(1, len(words) - width + 2),
                       lambda place: array_to_string(words[place:place + width - 1], ' '))
    ) AS wording
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
    FROM windows doc JOIN windows item USING (wording) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
