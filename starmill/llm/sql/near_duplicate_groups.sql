WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS (
    SELECT a, b
    FROM (SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reachable(row_no, reached) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT b, reached FROM reachable JOIN links ON a = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached) AS kept
FROM texts JOIN reachable USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, doc_id, size
