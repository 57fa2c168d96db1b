-- uses: models/current_models
-- uses: models/past_models
-- uses: models/merged_fact
-- uses: quality/check_failures
WITH deployed AS (SELECT * EXCLUDE (schedule) FROM merged WHERE schedule = 'october and now'),
mart_rows(model, moment, content) AS (
    SELECT 'dim_customers', moment,
        to_json(row(customer_id, first_name, last_name, email, country, created_at))::TEXT
    FROM customers_at
    UNION ALL SELECT 'dim_products', moment,
        to_json(row(product_id, product_name, category, price))::TEXT
    FROM products_at
    UNION ALL SELECT DISTINCT 'dim_date', moment, order_date::TEXT FROM orders_at
    UNION ALL SELECT model, moment, row(order_item_id, order_id, customer_id, product_id,
        order_date,
        status, quantity, unit_price, if(model = 'fact_sales', NULL, _ingestion_timestamp))::TEXT
    FROM (
        SELECT 'fact_sales' AS model, * FROM lines_at
        UNION ALL SELECT 'fact_sales_incremental', * FROM lines_at WHERE moment = '2025-10-01'
        UNION ALL SELECT 'fact_sales_incremental', TIMESTAMP 'infinity', * FROM deployed)
),
copies AS (
    SELECT model, content, count(*) FILTER (moment = '2025-10-01') AS old,
        count(*) FILTER (moment = 'infinity') AS new
    FROM mart_rows GROUP BY ALL
),
failed(model, n) AS (
    SELECT model, count(*) FILTER (failures > 0) FROM check_failures
    WHERE model != 'fact_sales_incremental' GROUP BY model
    UNION ALL
    SELECT 'fact_sales_incremental', list_sum([
        count(order_item_id) < count(*), count(f.customer_id) < count(*),
        count(f.product_id) < count(*), count(order_date) < count(*),
        count(DISTINCT order_item_id) < count(order_item_id),
        count(c.customer_id) < count(f.customer_id), count(p.product_id) < count(f.product_id)
    ]::INT[])
    FROM deployed f
    LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (product_id)
)
SELECT model, sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after,
    sum(greatest(new - old, 0))::BIGINT AS rows_added,
    sum(greatest(old - new, 0))::BIGINT AS rows_removed, coalesce(n, 0)::INT AS failed_checks
FROM copies LEFT JOIN failed USING (model)
GROUP BY ALL
