-- uses: sources/landed_records
SELECT drop_no, file_name, column_no::INT AS column_no, header[column_no] AS column_name,
    CASE count(value) WHEN 0 THEN 'text' WHEN count(as_integer) THEN 'integer'
        WHEN count(*) FILTER (is_number) THEN 'number' WHEN count(as_date) THEN 'date'
        ELSE 'text' END AS inferred_type,
    count(*) AS row_count, count(*) - count(value) AS null_count, d.column_name AS expected_name,
    coalesce(header[column_no] = d.column_name, false) AS name_matches
FROM fields LEFT JOIN dataset_columns d USING (dataset, column_no)
WHERE column_no <= len(header)
GROUP BY ALL
