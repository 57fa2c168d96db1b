-- uses: sources/landed_records
WITH keyed AS (
    SELECT file_id, as_integer AS key, list_sort(list(DISTINCT variant)) AS variants
    FROM (
        SELECT *, list(value ORDER BY column_no) OVER (PARTITION BY file_id, line_no)[2:] AS variant
        FROM cells)
    WHERE column_no = 1 AND as_integer IS NOT NULL
    GROUP BY ALL
),
successive AS (
    SELECT drop_no, dataset, file_id,
        lag(file_id) OVER (PARTITION BY dataset ORDER BY drop_no) AS prior
    FROM dataset_files QUALIFY prior IS NOT NULL
),
earlier AS (
    SELECT drop_no, dataset, key, variants FROM successive JOIN keyed k ON k.file_id = prior
),
later AS (SELECT drop_no, dataset, key, variants FROM successive JOIN keyed USING (file_id))
SELECT drop_no, dataset, count(*) FILTER (earlier.variants IS NULL) AS added_keys,
    count(*) FILTER (later.variants IS NULL) AS dropped_keys,
    count(*) FILTER (earlier.variants != later.variants) AS changed_keys,
    count(*) FILTER (earlier.variants = later.variants) AS unchanged_keys
FROM earlier FULL JOIN later USING (drop_no, dataset, key)
GROUP BY ALL
