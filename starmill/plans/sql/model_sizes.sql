-- The rows, keys and null cells of every model after a first build.
model_cells(model, key, filled) AS (
    SELECT 'stg_customers', customer_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_customers)
    UNION ALL SELECT 'stg_products', product_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_products)
    UNION ALL SELECT 'stg_orders', order_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_orders)
    UNION ALL SELECT 'stg_order_items', order_item_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_order_items)
    UNION ALL SELECT 'int_customers_deduped', customer_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM int_customers_deduped)
    UNION ALL SELECT 'int_products_deduped', product_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM int_products_deduped)
    UNION ALL SELECT 'int_orders_deduped', order_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM int_orders_deduped)
    UNION ALL SELECT 'int_order_items_deduped', order_item_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM int_order_items_deduped)
    UNION ALL SELECT 'dim_customers', customer_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_customers)
    UNION ALL SELECT 'dim_products', product_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_products)
    UNION ALL SELECT 'dim_date', date_day, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_date)
    UNION ALL SELECT 'fact_sales', order_item_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_sales)
    UNION ALL SELECT 'fact_sales_incremental', order_item_id, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_sales_incremental)
),
model_sizes AS (
    SELECT model,
        CASE model[:3] WHEN 'stg' THEN 'STAGING' WHEN 'int' THEN 'INTERMEDIATE' ELSE 'MARTS'
            END AS layer,
        count(*) AS row_count, count(DISTINCT key) AS key_count,
        sum(len(filled) - list_count(filled))::BIGINT AS null_values
    FROM model_cells GROUP BY model
)
