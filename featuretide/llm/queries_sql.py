"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), false, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE NOT is_document AND words <> []
), passages AS (
    SELECT doc_id, item_id, is_document, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda n: {'start': n, 'passage': array_to_string(words[n:n + size - 1], ' ')}
    ), recursive := true)
    FROM split JOIN sizes ON is_document OR size = least(len(words), 10)
), covered AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.start, found.start + found.size)) AS place
    FROM passages AS found JOIN passages AS item USING (passage)
    WHERE found.is_document AND NOT item.is_document
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
"""
