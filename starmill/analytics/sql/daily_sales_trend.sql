-- uses: models/current_models
WITH days AS (
    SELECT order_date, strftime(order_date, '%a') AS day_name,
        count(DISTINCT order_id) AS order_count, coalesce(sum(sales_amount), 0) AS revenue
    FROM completed WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
    sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS revenue_ytd
FROM days
