-- uses: models/current_models
-- uses: models/past_models
WITH target AS (FROM lines_at WHERE moment = '2025-10-01'),
lines AS (
    SELECT f.*, (SELECT max(_ingestion_timestamp) FROM target) AS watermark,
        i._ingestion_timestamp AS item_time, o._ingestion_timestamp AS order_time
    FROM fact_sales_incremental f
    JOIN int_order_items_deduped i ON i.order_item_id IS NOT DISTINCT FROM f.order_item_id
    JOIN int_orders_deduped o ON o.order_id = f.order_id
)
SELECT * EXCLUDE (item_time, order_time),
    CASE WHEN order_time <= watermark THEN 'item' WHEN item_time <= watermark THEN 'order'
        ELSE 'both' END AS changed_side,
    CASE WHEN order_item_id IN (SELECT order_item_id FROM target) THEN 'update'
        ELSE 'insert' END AS merge_action
FROM lines
WHERE watermark IS NULL OR _ingestion_timestamp > watermark
