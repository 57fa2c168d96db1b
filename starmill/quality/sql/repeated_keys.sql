-- uses: models/current_models
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id FROM stg_order_items
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'fact_sales', 'order_item_id', order_item_id FROM fact_sales
    UNION ALL
    SELECT 'fact_sales_incremental', 'order_item_id', order_item_id FROM fact_sales_incremental
) AS t(model, column_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
