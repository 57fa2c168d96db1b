-- uses: models/current_models
-- uses: history/raw_cells
-- uses: sources/landed_records
WITH stored AS (
    SELECT dataset, business_key, stored_values FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY dataset, business_key ORDER BY version_no DESC) = 1
),
compared AS (
    SELECT drop_no, dataset, line_no, business_key, bool_or(stored_values IS NULL) AS is_new,
        string_agg(column_name, ',' ORDER BY column_no) FILTER (
            column_no > 1 AND coalesce(value, '') != coalesce(stored_values[column_no], '')
        ) AS differing
    FROM (
        SELECT *, max(as_integer) FILTER (column_no = 1) OVER (PARTITION BY file_id, line_no)
            AS business_key
        FROM loadable_cells)
    LEFT JOIN stored USING (dataset, business_key)
    GROUP BY ALL
)
SELECT drop_no, dataset, business_key,
    CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change_type,
    CASE WHEN NOT is_new THEN differing END AS changed_columns
FROM compared
WHERE is_new OR differing IS NOT NULL
