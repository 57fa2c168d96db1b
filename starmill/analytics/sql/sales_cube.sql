-- uses: models/current_models
SELECT grouping(order_year, country, category)::INT AS total_level, order_year, country, category,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM completed)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
