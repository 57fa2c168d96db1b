-- uses: models/current_models
-- uses: plans/model_sizes
SELECT model, 'DEV_' || layer AS schema_name,
    CASE WHEN layer != 'MARTS' THEN 'view' WHEN model LIKE '%incremental' THEN 'incremental'
        ELSE 'table' END AS materialization,
    row_count, key_count, null_values
FROM model_sizes
