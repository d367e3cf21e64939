-- The groups of the `stripped` names in a relation `mentions`, whose `is_record` says which of them count.
WITH RECURSIVE spellings AS (
    SELECT stripped AS spelling, count(*) FILTER (is_record) AS records,
        translate(strip_accents(stripped), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM mentions
    WHERE length(stripped) BETWEEN 5 AND 150
    GROUP BY stripped
),
-- DuckDB counts edits in bytes, so the few non-ASCII characters left borrow the unused small letters.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '')
    FROM (SELECT unnest(regexp_extract_all(folded, '[^[:ascii:]]')) AS letter FROM spellings)
),
nodes AS MATERIALIZED (
    SELECT DISTINCT folded, translate(folded, (SELECT * FROM alphabet), 'abcdefghijklmnopqrstuvwxyz') AS bytes
    FROM spellings
),
links AS MATERIALIZED (
    SELECT a.folded, b.folded AS neighbour FROM nodes AS a JOIN nodes AS b ON levenshtein(a.bytes, b.bytes) <= 1
),
reached AS (
    SELECT folded AS origin, folded FROM nodes
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (folded)
)
SELECT spelling, records,
    first(spelling) OVER (PARTITION BY component ORDER BY records DESC, spelling) AS canonical,
    count(*) OVER (PARTITION BY component) AS group_spellings,
    (sum(records) OVER (PARTITION BY component))::BIGINT AS group_records
FROM spellings JOIN (SELECT folded, min(origin) AS component FROM reached GROUP BY ALL) USING (folded)
