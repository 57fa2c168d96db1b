WITH states AS (
    SELECT *, row(order_id, product_id, quantity, unit_price) AS state FROM raw_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id, _ingestion_timestamp ORDER BY
        _pipeline_run_id DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC,
        _source_file DESC) = 1
)
SELECT * EXCLUDE (state) FROM states
QUALIFY state IS DISTINCT FROM
    lag(state) OVER (PARTITION BY order_item_id ORDER BY _ingestion_timestamp)
