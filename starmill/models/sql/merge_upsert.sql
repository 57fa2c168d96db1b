-- uses: models/current_models
WITH sides AS (
    SELECT customer_id, first_name, last_name, email, country, created_at,
        _ingestion_timestamp >= '2025-07-01' AS in_batch
    FROM stg_customers
    QUALIFY row_number() OVER (PARTITION BY in_batch, customer_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, first_name DESC, last_name DESC,
        email DESC, country DESC, created_at DESC) = 1
)
SELECT * EXCLUDE (in_batch, on_both),
    CASE WHEN on_both THEN 'updated' WHEN in_batch THEN 'inserted' ELSE 'kept' END AS merge_action
FROM (SELECT *, count(customer_id) OVER (PARTITION BY customer_id) = 2 AS on_both FROM sides)
WHERE in_batch OR NOT on_both
