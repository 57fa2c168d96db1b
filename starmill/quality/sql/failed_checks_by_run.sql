-- uses: models/current_models
WITH lines AS (
    SELECT i.*, customer_id, order_date, o._pipeline_run_id AS order_run
    FROM int_order_items_deduped i JOIN int_orders_deduped o USING (order_id)
),
verdicts(run_id, model, label, offends) AS (
    SELECT _pipeline_run_id, 'int_orders_deduped',
        unnest(['order_id not_null', 'customer_id not_null', 'status not_null',
            'status accepted_values']),
        unnest([order_id IS NULL, customer_id IS NULL, status IS NULL,
            status NOT IN ('completed', 'pending', 'cancelled')])
    FROM int_orders_deduped
    UNION ALL
    SELECT _pipeline_run_id, 'dim_customers',
        unnest(['customer_id not_null', 'email not_null', 'country not_null']),
        unnest([customer_id IS NULL, email IS NULL, country IS NULL])
    FROM int_customers_deduped
    UNION ALL
    SELECT _pipeline_run_id, 'dim_products',
        unnest(['product_id not_null', 'product_name not_null', 'price not_null',
            'category not_null']),
        unnest([product_id IS NULL, product_name IS NULL, price IS NULL, category IS NULL])
    FROM int_products_deduped
    UNION ALL
    SELECT order_run, 'fact_sales',
        unnest(['customer_id not_null', 'order_date not_null', 'customer_id relationships']),
        unnest([l.customer_id IS NULL, order_date IS NULL,
            l.customer_id IS NOT NULL AND d.customer_id IS NULL])
    FROM lines l LEFT JOIN dim_customers d USING (customer_id)
    UNION ALL
    SELECT _pipeline_run_id, 'fact_sales',
        unnest(['order_item_id not_null', 'product_id not_null', 'product_id relationships',
            '* assert_positive_sales_values']),
        unnest([order_item_id IS NULL, l.product_id IS NULL,
            l.product_id IS NOT NULL AND d.product_id IS NULL, quantity <= 0 OR unit_price < 0])
    FROM lines l LEFT JOIN dim_products d USING (product_id)
)
SELECT run_id, model, split_part(label, ' ', 1) AS column_name,
    split_part(label, ' ', 2) AS check_name, count(*) AS offending_rows
FROM verdicts
WHERE offends
GROUP BY ALL
