WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT row_no, is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM places
), windows AS (
    SELECT id AS item_id, next_words AS words FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), runs AS (
    SELECT row_no, place, next_words[1:size] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS size FROM windows) ON size <= len(next_words)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + len(words))) AS hit
          FROM runs JOIN windows USING (words))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.row_no = texts.row_no
WHERE NOT is_item
