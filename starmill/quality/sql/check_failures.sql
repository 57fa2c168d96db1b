-- The null cells that the suite looks for, and the failures of all its checks on a first build.
both_facts AS (
    SELECT *, unnest(['fact_sales', 'fact_sales_incremental']) AS model FROM fact_sales
),
required_cells AS (
    SELECT 'int_orders_deduped' AS model, order_id AS row_key,
        unnest(['order_id', 'customer_id', 'status']) AS column_name,
        unnest([order_id IS NULL, customer_id IS NULL, status IS NULL]) AS is_null
    FROM int_orders_deduped
    UNION ALL
    SELECT 'dim_customers', customer_id, unnest(['customer_id', 'email', 'country']),
        unnest([customer_id IS NULL, email IS NULL, country IS NULL])
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id, unnest(['product_id', 'product_name', 'price', 'category']),
        unnest([product_id IS NULL, product_name IS NULL, price IS NULL, category IS NULL])
    FROM dim_products
    UNION ALL
    SELECT model, order_item_id,
        unnest(['order_item_id', 'order_id', 'customer_id', 'product_id', 'order_date']),
        unnest([order_item_id IS NULL, order_id IS NULL, customer_id IS NULL, product_id IS NULL,
            order_date IS NULL])
    FROM both_facts
),
check_failures(model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'not_null', count(*) FILTER (is_null) FROM required_cells
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL
    SELECT 'dim_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL
    SELECT model, 'order_item_id', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT model, count(order_item_id) AS n FROM both_facts GROUP BY model, order_item_id)
    GROUP BY model
    UNION ALL
    SELECT 'int_orders_deduped', 'status', 'accepted_values', count(DISTINCT status)
    FROM int_orders_deduped WHERE status NOT IN ('completed', 'pending', 'cancelled')
    UNION ALL
    SELECT model, 'customer_id', 'relationships', count(f.customer_id) - count(d.customer_id)
    FROM both_facts f LEFT JOIN dim_customers d USING (customer_id) GROUP BY model
    UNION ALL
    SELECT model, 'product_id', 'relationships', count(f.product_id) - count(d.product_id)
    FROM both_facts f LEFT JOIN dim_products d USING (product_id) GROUP BY model
    UNION ALL
    SELECT 'fact_sales', '*', 'assert_positive_sales_values', count(*)
    FROM fact_sales WHERE quantity <= 0 OR unit_price < 0
    UNION ALL
    SELECT 'fact_sales', '*', 'assert_sales_amount', count(*)
    FROM fact_sales WHERE sales_amount != quantity * unit_price
)
