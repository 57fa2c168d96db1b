-- uses: models/current_models
SELECT order_date, status, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS revenue
FROM fact_sales
GROUP BY ALL
