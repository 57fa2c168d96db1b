-- uses: models/current_models
-- uses: models/past_models
-- uses: plans/model_sizes
WITH targets(target_name, prefix, moment) AS (VALUES
    ('prod', 'PROD_', TIMESTAMP '2025-01-01'), ('ci', 'CI_', TIMESTAMP '2025-05-01'),
    ('dev', 'DEV_', TIMESTAMP '2025-09-01'), ('qa', '', TIMESTAMP 'infinity')
),
marts(model, moment, n) AS (
    SELECT 'dim_customers', moment, count(*) FROM customers_at GROUP BY moment
    UNION ALL SELECT 'dim_products', moment, count(*) FROM products_at GROUP BY moment
    UNION ALL SELECT 'dim_date', moment, count(DISTINCT [order_date]) FROM orders_at GROUP BY moment
    UNION ALL SELECT unnest(['fact_sales', 'fact_sales_incremental']), moment, count(*)
    FROM lines_at GROUP BY moment
)
SELECT target_name, model, prefix || layer AS schema_name,
    CASE WHEN layer = 'MARTS' THEN coalesce(n, 0) ELSE row_count END AS row_count
FROM (SELECT *, unnest((SELECT list(model) FROM model_sizes)) AS model FROM targets)
JOIN model_sizes USING (model)
LEFT JOIN marts USING (model, moment)
