-- uses: models/current_models
SELECT date_trunc('month', order_date)::DATE AS month_start, country,
    count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'pending') AS pending_orders,
    count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    count(*) - completed_orders - pending_orders - cancelled_orders AS other_orders,
    cancelled_orders / nullif(cancelled_orders + completed_orders, 0) AS cancellation_rate
FROM int_orders_deduped LEFT JOIN dim_customers USING (customer_id)
WHERE order_id IS NOT NULL
GROUP BY month_start, country
