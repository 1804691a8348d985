"""DuckDB SQL reference implementations of two named queries, used for independent validation.

The SQL is intentionally brute-force: it joins all n-gram windows and compares every pair of
documents that share a shingle.
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BENCHMARK_OVERLAP = rf"""
    WITH texts AS (
        SELECT * EXCLUDE (text),
            coalesce(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
        FROM (
            SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
            UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
        )
    ), widths AS (
        SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
    ), windows AS (
        SELECT doc_id, item_id, is_item, width,
            unnest(range(1, len(words) - width + 2)) AS first,
            unnest([
                array_to_string(words[n : n + width - 1], ' ')
                FOR n IN range(1, len(words) - width + 2)
            ]) AS content
        FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
    ), hits AS (
        SELECT own.doc_id, item.item_id, unnest(range(own.first, own.first + own.width)) AS word
        FROM windows own JOIN windows item USING (content)
        WHERE item.is_item AND NOT own.is_item
    ), totals AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM hits GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
        totals.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN totals USING (doc_id) WHERE NOT is_item
"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))
        ]) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
    ), pairs AS (
        SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT pairs.doc_id, other_id
        FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
        WHERE 100 * shared >= 85 * (one.size + other.size - shared)
    ), reached (doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other_id
        FROM reached JOIN links ON links.doc_id = reached.other_id
    )
    SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other_id) AS component_id,
        doc_id = min(other_id) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
