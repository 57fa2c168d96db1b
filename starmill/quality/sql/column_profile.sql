-- uses: history/raw_cells
-- uses: sources/landed_records
SELECT dataset, column_name, count(run_id) AS row_count, count(run_id) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') - count(*) FILTER (value SIMILAR TO ' +')
        AS padded_count,
    first(value ORDER BY magnitude, value) AS min_value,
    first(value ORDER BY magnitude DESC, value DESC) AS max_value
FROM (
    SELECT *, CASE WHEN kind IN ('integer', 'price') THEN value::DECIMAL(30, 2) END AS magnitude
    FROM dataset_columns LEFT JOIN (
        SELECT dataset, run_id, unnest(names) AS column_name, unnest(stored_values) AS value
        FROM raw_rows) USING (dataset, column_name))
GROUP BY ALL
