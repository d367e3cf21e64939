WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[start + 1:start + 3], ' ')
        FOR start IN range(greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM texts
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members AS a JOIN members AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id AS origin, doc_id FROM sets
    UNION
    SELECT origin, partner FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY ALL) USING (doc_id)
