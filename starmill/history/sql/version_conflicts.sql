-- uses: history/raw_cells
SELECT dataset, business_key, loaded_at, count(*) AS row_count,
    count(DISTINCT cleaned_values) AS variants, count(DISTINCT run_id) AS run_count,
    loaded_at = max(loaded_at) OVER (PARTITION BY dataset, business_key) AS affects_current
FROM raw_rows
WHERE business_key IS NOT NULL
GROUP BY dataset, business_key, loaded_at
QUALIFY variants > 1
