-- uses: models/current_models
WITH gaps AS (
    SELECT customer_id, median(gap::DOUBLE) AS median_gap_days
    FROM (
        SELECT customer_id,
            order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
        FROM (SELECT DISTINCT customer_id, order_date FROM completed))
    GROUP BY customer_id
)
SELECT customer_id, country, count(DISTINCT order_id) AS order_count,
    coalesce(sum(sales_amount), 0) AS revenue,
    revenue::DOUBLE / nullif(order_count, 0) AS mean_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date, median_gap_days
FROM dim_customers LEFT JOIN completed USING (customer_id) LEFT JOIN gaps USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, country, median_gap_days
