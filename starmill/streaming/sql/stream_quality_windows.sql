SELECT date_trunc('hour', _ingestion_timestamp) AS window_start, count(*) AS row_count,
    count(*) - count(order_id) AS null_order_ids, count(*) - count(product_id) AS null_product_ids,
    count(*) FILTER (quantity <= 0) AS bad_quantities,
        count(*) FILTER (unit_price <= 0) AS bad_prices,
    count(*) FILTER (order_id IS NULL OR product_id IS NULL OR quantity <= 0 OR unit_price <= 0)
        AS bad_rows,
    bad_rows * 50 > row_count AS alert
FROM raw_order_items
GROUP BY window_start
