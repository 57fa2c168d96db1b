-- The models as they were known before each of several moments; 'infinity' stands for now.
moments AS (
    SELECT unnest(['2025-01-01', '2025-04-01', '2025-05-01', '2025-07-01', '2025-09-01',
        '2025-10-01', 'infinity'])::TIMESTAMP AS moment
),
customers_at AS (
    SELECT moment, customer_id, first_name, last_name, email, country, created_at
    FROM stg_customers JOIN moments ON _ingestion_timestamp < moment
    QUALIFY row_number() OVER (PARTITION BY moment, customer_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, first_name DESC, last_name DESC,
        email DESC, country DESC, created_at DESC) = 1
),
products_at AS (
    SELECT moment, product_id, product_name, category, price
    FROM stg_products JOIN moments ON _ingestion_timestamp < moment
    QUALIFY row_number() OVER (PARTITION BY moment, product_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, product_name DESC, category DESC,
        price DESC) = 1
),
orders_at AS (
    SELECT * FROM stg_orders JOIN moments ON _ingestion_timestamp < moment
    QUALIFY row_number() OVER (PARTITION BY moment, order_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, customer_id DESC, order_date DESC,
        status DESC) = 1
),
items_at AS (
    SELECT * FROM stg_order_items JOIN moments ON _ingestion_timestamp < moment
    QUALIFY row_number() OVER (PARTITION BY moment, order_item_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, order_id DESC, product_id DESC,
        quantity DESC, unit_price DESC) = 1
),
lines_at AS (
    SELECT moment, order_item_id, order_id, customer_id, product_id, order_date, status, quantity,
        unit_price, (quantity * unit_price)::DECIMAL(31, 2) AS sales_amount,
        greatest(i._ingestion_timestamp, o._ingestion_timestamp) AS _ingestion_timestamp
    FROM items_at i JOIN orders_at o USING (moment, order_id)
)
