-- uses: models/current_models
SELECT order_item_id, f.product_id, order_date, quantity, unit_price, price AS list_price,
    _ingestion_timestamp AS price_loaded_at,
    (quantity * (price - unit_price))::DECIMAL(38, 2) AS discount_amount
FROM fact_sales f
LEFT JOIN stg_products p ON p.product_id = f.product_id AND _ingestion_timestamp::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingestion_timestamp DESC,
    _pipeline_run_id DESC, product_name DESC, category DESC, price DESC) = 1
