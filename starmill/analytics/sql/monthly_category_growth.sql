-- uses: models/current_models
WITH monthly AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start,
        coalesce(sum(sales_amount), 0) AS revenue
    FROM completed LEFT JOIN dim_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT n.*, m.revenue AS prior_month_revenue, y.revenue AS prior_year_revenue,
    CASE WHEN m.revenue > 0 THEN (n.revenue - m.revenue)::DOUBLE / m.revenue END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (n.revenue - y.revenue)::DOUBLE / y.revenue END AS year_growth
FROM monthly n
LEFT JOIN monthly m
    ON m.category IS NOT DISTINCT FROM n.category
    AND m.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.category IS NOT DISTINCT FROM n.category
    AND y.month_start = n.month_start - INTERVAL 1 YEAR
