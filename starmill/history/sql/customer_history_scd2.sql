-- uses: models/current_models
WITH states AS (
    SELECT customer_id, first_name, last_name, email, country, created_at,
        _ingestion_timestamp AS valid_from,
        row(first_name, last_name, email, country, created_at) AS state
    FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY _pipeline_run_id DESC,
        first_name DESC, last_name DESC, email DESC, country DESC, created_at DESC) = 1
),
openings AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT * EXCLUDE (state, valid_from), row_number() OVER in_time::INT AS version_no, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
