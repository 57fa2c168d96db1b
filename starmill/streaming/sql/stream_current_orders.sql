-- uses: models/current_models
SELECT c.order_id, c.customer_id, c.order_date, c.status, c._ingestion_timestamp,
    min(r._ingestion_timestamp) AS first_loaded_at, count(*) AS version_count
FROM int_orders_deduped c JOIN raw_orders r ON r.order_id IS NOT DISTINCT FROM c.order_id
GROUP BY ALL
