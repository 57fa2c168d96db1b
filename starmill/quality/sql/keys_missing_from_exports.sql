-- uses: models/current_models
-- uses: history/raw_cells
-- uses: sources/landed_records
WITH exported AS (SELECT dataset, as_integer AS business_key FROM cells WHERE column_no = 1),
sold(dataset, business_key, n) AS (
    SELECT 'customers', customer_id, count(*) FROM fact_sales GROUP BY ALL
    UNION ALL SELECT 'products', product_id, count(*) FROM fact_sales GROUP BY ALL
)
SELECT dataset, business_key, max(loaded_at) AS last_loaded_at, count(*) AS version_count,
    coalesce(n, 0) AS sales_lines
FROM raw_rows
ANTI JOIN exported USING (dataset, business_key)
LEFT JOIN sold USING (dataset, business_key)
WHERE dataset IN ('customers', 'products') AND business_key IS NOT NULL
GROUP BY ALL
