-- uses: models/current_models
SELECT 'item_without_order' AS problem, order_id, order_item_id, NULL::TEXT AS status,
    (quantity * unit_price)::DECIMAL(31, 2) AS lost_amount, _ingestion_timestamp AS loaded_at
FROM int_order_items_deduped ANTI JOIN int_orders_deduped USING (order_id)
UNION ALL
SELECT 'order_without_items', order_id, NULL, status, NULL, _ingestion_timestamp
FROM int_orders_deduped ANTI JOIN int_order_items_deduped USING (order_id)
