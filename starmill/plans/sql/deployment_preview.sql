-- uses: models/current_models
-- uses: models/past_models
WITH cells(model, moment, key, column_name, value) AS (
    SELECT 'dim_customers', moment, customer_id,
        unnest(['first_name', 'last_name', 'email', 'country', 'created_at']),
        unnest([first_name, last_name, email, country, created_at::TEXT])
    FROM customers_at
    UNION ALL
    SELECT 'dim_products', moment, product_id, unnest(['product_name', 'category', 'price']),
        unnest([product_name, category, price::TEXT])
    FROM products_at
    UNION ALL
    SELECT 'fact_sales', moment, order_item_id,
        unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'status', 'quantity',
            'unit_price', 'sales_amount']),
        unnest([order_id::TEXT, customer_id::TEXT, product_id::TEXT, order_date::TEXT, status,
            quantity::TEXT, unit_price::TEXT, sales_amount::TEXT])
    FROM lines_at
)
SELECT model, column_name, count(*) AS compared_rows,
    count(*) FILTER (a.value IS DISTINCT FROM b.value) AS changed_rows,
    count(b.value) FILTER (a.value IS NULL) AS filled_rows,
    count(a.value) FILTER (b.value IS NULL) AS emptied_rows
FROM cells a JOIN cells b USING (model, key, column_name)
WHERE a.moment = '2025-10-01' AND b.moment = 'infinity'
GROUP BY ALL
