"""DuckDB reference queries that define the expected output of the corpus reports in tests."""

CONTAMINATION_PER_DOCUMENT = r"""
WITH document_words AS (
    SELECT doc_id, row_number() OVER () AS document,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), numbered AS MATERIALIZED (
    SELECT * FROM document_words
), item_words AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item, size,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM item_words
    WHERE size > 0
), passages AS (
    SELECT document, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM numbered, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT document, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT document, item, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.document IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (document)
"""
