WITH RECURSIVE worded AS (
    SELECT DISTINCT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([
               concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
               FOR i IN generate_series(1, greatest(len(words) - 4, 1))
           ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a
    JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    FROM links
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS lowest FROM reached GROUP BY doc_id) USING (doc_id)
