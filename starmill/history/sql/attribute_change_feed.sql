-- uses: history/raw_cells
WITH states AS (
    FROM raw_rows WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset, business_key, loaded_at ORDER BY version_no DESC) = 1
),
steps AS (
    SELECT *, lag(cleaned_values) OVER (PARTITION BY dataset,
        business_key ORDER BY loaded_at) AS old
    FROM states QUALIFY old IS NOT NULL
)
FROM (
    SELECT dataset, business_key, loaded_at AS changed_at, unnest(names) AS column_name,
        unnest(old) AS old_value, unnest(cleaned_values) AS new_value, run_id
    FROM steps)
WHERE old_value IS DISTINCT FROM new_value
