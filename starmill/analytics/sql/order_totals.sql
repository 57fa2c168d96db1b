-- uses: models/current_models
SELECT order_id, o.customer_id, o.order_date, o.status, count(f.order_id) AS line_count,
    count(DISTINCT product_id) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS order_total
FROM int_orders_deduped o LEFT JOIN fact_sales f USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
