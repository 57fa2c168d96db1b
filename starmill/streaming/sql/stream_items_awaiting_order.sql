WITH links AS (
    SELECT order_item_id, order_id, min(_ingestion_timestamp) AS item_loaded_at FROM raw_order_items
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
),
arrivals AS (
    SELECT order_id, min(_ingestion_timestamp) AS order_loaded_at FROM raw_orders GROUP BY ALL
),
clock AS (
    SELECT max(_ingestion_timestamp) FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_items)
)
FROM links LEFT JOIN arrivals USING (order_id)
WHERE coalesce(order_loaded_at, (FROM clock)) > item_loaded_at + INTERVAL 24 HOURS
