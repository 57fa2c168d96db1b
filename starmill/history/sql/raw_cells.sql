-- The rows of all four raw tables in one shape, with their columns as lists of text.
raw_rows AS (
    SELECT 'customers' AS dataset, customer_id AS business_key, _ingestion_timestamp AS loaded_at,
        _pipeline_run_id AS run_id,
        ['customer_id', 'first_name', 'last_name', 'email', 'country', 'created_at'] AS names,
        [customer_id::TEXT, first_name, last_name, email, country, created_at::TEXT]
            AS stored_values,
        [customer_id::TEXT, trim(first_name, ' '), trim(last_name, ' '), lower(trim(email, ' ')),
            trim(country, ' '), created_at::TEXT] AS cleaned_values,
        -row_number() OVER (ORDER BY _ingestion_timestamp DESC, _pipeline_run_id DESC,
            trim(first_name, ' ') DESC, trim(last_name, ' ') DESC, lower(trim(email, ' ')) DESC,
            trim(country, ' ') DESC, created_at DESC, first_name DESC, last_name DESC, email DESC,
            country DESC) AS version_no
    FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, _ingestion_timestamp, _pipeline_run_id,
        ['product_id', 'product_name', 'category', 'price'],
        [product_id::TEXT, product_name, category, price::TEXT],
        [product_id::TEXT, trim(product_name, ' '), trim(category, ' '), price::TEXT],
        -row_number() OVER (ORDER BY _ingestion_timestamp DESC, _pipeline_run_id DESC,
            trim(product_name, ' ') DESC, trim(category, ' ') DESC, price DESC, product_name DESC,
            category DESC)
    FROM raw_products
    UNION ALL
    SELECT 'orders', order_id, _ingestion_timestamp, _pipeline_run_id,
        ['order_id', 'customer_id', 'order_date', 'status'],
        [order_id::TEXT, customer_id::TEXT, order_date::TEXT, status],
        [order_id::TEXT, customer_id::TEXT, order_date::TEXT, lower(trim(status, ' '))],
        -row_number() OVER (ORDER BY _ingestion_timestamp DESC, _pipeline_run_id DESC,
            customer_id DESC, order_date DESC, lower(trim(status, ' ')) DESC, status DESC)
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', order_item_id, _ingestion_timestamp, _pipeline_run_id,
        ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'],
        [order_item_id::TEXT, order_id::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT]
            AS stored_values,
        stored_values,
        -row_number() OVER (ORDER BY _ingestion_timestamp DESC, _pipeline_run_id DESC,
            order_id DESC, product_id DESC, quantity DESC, unit_price DESC)
    FROM raw_order_items
)
