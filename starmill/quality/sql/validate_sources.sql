-- uses: sources/landed_records
-- uses: quality/delivery_rules
WITH counts AS (
    SELECT drop_no, rule_no,
        CASE WHEN rule_name = 'unique' THEN count(*) - count(DISTINCT [key_text])
            ELSE count(*) FILTER (offends) END AS failures
    FROM examined GROUP BY drop_no, rule_no, rule_name
),
outcomes AS (
    SELECT drop_no, rule_no, dataset, column_name, rule_name,
        CASE WHEN file_id IS NULL THEN 'missing_file'
            WHEN file_id NOT IN (SELECT file_id FROM records) THEN 'empty_file'
            WHEN failures IS NULL THEN 'missing_column'
            WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS outcome,
        failures
    FROM (SELECT *,
        unnest((SELECT list(DISTINCT drop_no) FROM landing_files)) AS drop_no FROM rules)
    LEFT JOIN dataset_files USING (drop_no, dataset)
    LEFT JOIN counts USING (drop_no, rule_no)
)
SELECT *, outcome != 'passed' AND row_number() OVER (
    PARTITION BY drop_no ORDER BY outcome NOT LIKE '%file', outcome = 'passed', rule_no) = 1
    AS first_error
FROM outcomes
