-- uses: models/current_models
SELECT order_item_id, order_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM fact_sales ANTI JOIN dim_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT order_item_id, order_id, 'product_id', product_id
FROM fact_sales ANTI JOIN dim_products USING (product_id) WHERE product_id IS NOT NULL
