-- uses: models/current_models
-- uses: quality/check_failures
-- uses: plans/model_sizes
WITH skipped AS (
    SELECT DISTINCT unnest(['dim_date', 'fact_sales', 'fact_sales_incremental']) AS model,
        true AS gone
    FROM check_failures c WHERE c.model = 'int_orders_deduped' AND failures > 0
),
steps(model, column_name, step_name, result, n) AS (
    SELECT model, '*', 'build', 'built', row_count FROM model_sizes
    UNION ALL
    SELECT model, column_name, check_name, CASE WHEN failures = 0 THEN 'passed' ELSE 'failed' END,
        failures
    FROM check_failures
)
SELECT model, column_name, step_name, CASE WHEN gone THEN 'skipped' ELSE result END AS outcome,
    CASE WHEN gone THEN NULL ELSE n END AS row_count
FROM steps LEFT JOIN skipped USING (model)
