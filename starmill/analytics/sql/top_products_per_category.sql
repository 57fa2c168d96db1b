-- uses: models/current_models
WITH sold AS (
    SELECT category, product_id, product_name, count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0) AS revenue
    FROM completed JOIN dim_products USING (product_id) GROUP BY ALL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS sales_rank,
    * EXCLUDE (category)
FROM sold
QUALIFY sales_rank <= 10
