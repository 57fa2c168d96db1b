-- The models, built from the whole history.
stg_customers AS (
    SELECT * REPLACE (
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email, trim(country, ' ') AS country)
    FROM raw_customers
),
stg_products AS (
    SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
    FROM raw_products
),
stg_orders AS (SELECT * REPLACE (lower(trim(status, ' ')) AS status) FROM raw_orders),
stg_order_items AS (SELECT * FROM raw_order_items),
int_customers_deduped AS (
    SELECT * REPLACE (
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email, trim(country, ' ') AS country)
    FROM raw_customers r
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, trim(r.first_name, ' ') DESC,
        trim(r.last_name, ' ') DESC, lower(trim(r.email, ' ')) DESC, trim(r.country, ' ') DESC,
        created_at DESC, r.first_name DESC, r.last_name DESC, r.email DESC, r.country DESC,
        _source_file DESC) = 1
),
int_products_deduped AS (
    SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
    FROM raw_products r
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, trim(r.product_name, ' ') DESC,
        trim(r.category, ' ') DESC, price DESC, r.product_name DESC, r.category DESC,
        _source_file DESC) = 1
),
int_orders_deduped AS (
    SELECT * REPLACE (lower(trim(status, ' ')) AS status)
    FROM raw_orders r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, customer_id DESC, order_date DESC,
        lower(trim(r.status, ' ')) DESC, r.status DESC, _source_file DESC) = 1
),
int_order_items_deduped AS (
    SELECT * FROM raw_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, order_id DESC, product_id DESC,
        quantity DESC, unit_price DESC, _source_file DESC) = 1
),
dim_customers AS (
    SELECT customer_id, first_name, last_name, email, country, created_at FROM int_customers_deduped
),
dim_products AS (SELECT product_id, product_name, category, price FROM int_products_deduped),
dim_date AS (
    SELECT DISTINCT order_date AS date_day, year(order_date)::INT AS year,
        quarter(order_date)::INT AS quarter, month(order_date)::INT AS month,
        strftime(order_date, '%b') AS month_name, day(order_date)::INT AS day,
        dayofweek(order_date)::INT AS day_of_week, strftime(order_date, '%a') AS day_name
    FROM int_orders_deduped
),
fact_sales_incremental AS (
    SELECT order_item_id, order_id, customer_id, product_id, order_date, status, quantity,
        unit_price, (quantity * unit_price)::DECIMAL(31, 2) AS sales_amount,
        greatest(i._ingestion_timestamp, o._ingestion_timestamp) AS _ingestion_timestamp
    FROM int_order_items_deduped i JOIN int_orders_deduped o USING (order_id)
),
fact_sales AS (SELECT * EXCLUDE (_ingestion_timestamp) FROM fact_sales_incremental),
completed AS (SELECT * FROM fact_sales WHERE status = 'completed')
