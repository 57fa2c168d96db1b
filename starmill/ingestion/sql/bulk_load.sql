-- uses: sources/landed_records
SELECT f.drop_no, f.dataset,
    CASE WHEN file_id IN (SELECT file_id FROM cells WHERE is_bad) THEN 'FAILED' ELSE 'SUCCESS'
        END AS status,
    count(DISTINCT line_no) AS row_count,
    count(DISTINCT as_integer) FILTER (column_no = 1) AS key_count,
    count(line_no) - count(value) AS null_values,
    coalesce(sum(as_price) FILTER (kind = 'price'), 0) AS price_total
FROM dataset_files f LEFT JOIN loadable_cells USING (file_id)
GROUP BY file_id, f.drop_no, f.dataset
