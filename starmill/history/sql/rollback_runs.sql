-- uses: history/raw_cells
WITH undone AS (SELECT pipeline_run_id FROM ingestion_file_log WHERE status = 'FAILED'),
was AS (
    FROM raw_rows WHERE business_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, business_key ORDER BY version_no DESC) = 1
),
restored AS (
    FROM raw_rows WHERE run_id NOT IN (FROM undone)
    QUALIFY row_number() OVER (PARTITION BY dataset, business_key ORDER BY version_no DESC) = 1
)
SELECT dataset, business_key, was.run_id AS undone_run_id,
    CASE WHEN restored.run_id IS NULL THEN 'removed' ELSE 'reverted' END AS effect,
    restored.run_id AS restored_run_id, restored.loaded_at AS restored_loaded_at
FROM was LEFT JOIN restored USING (dataset, business_key)
WHERE was.run_id IN (FROM undone)
