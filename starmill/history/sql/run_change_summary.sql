-- uses: history/raw_cells
WITH states AS (
    FROM raw_rows WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset, business_key, loaded_at ORDER BY version_no DESC) = 1
),
effects AS (
    SELECT dataset, run_id,
        CASE WHEN row_number() OVER in_time = 1 THEN 'new'
            WHEN stored_values = lag(stored_values) OVER in_time THEN 'none'
            WHEN cleaned_values = lag(cleaned_values) OVER in_time THEN 'cosmetic'
            ELSE 'real' END AS effect
    FROM states
    WINDOW in_time AS (PARTITION BY dataset, business_key ORDER BY loaded_at)
)
SELECT dataset, run_id, count(*) FILTER (effect = 'new') AS new_keys,
    count(*) FILTER (effect = 'real') AS real_changes,
    count(*) FILTER (effect = 'cosmetic') AS cosmetic_changes,
    count(*) FILTER (effect = 'none') AS unchanged_versions
FROM effects
GROUP BY ALL
