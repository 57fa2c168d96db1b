-- uses: models/current_models
SELECT p.*, c.country AS country_then, d.country AS country_now
FROM (
    SELECT order_id, customer_id, order_date, sum(sales_amount) AS sales_amount
    FROM completed GROUP BY ALL) p
LEFT JOIN dim_customers d ON d.customer_id = p.customer_id
LEFT JOIN stg_customers c
    ON c.customer_id = p.customer_id AND _ingestion_timestamp::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp DESC,
    _pipeline_run_id DESC, c.first_name DESC, c.last_name DESC, c.email DESC, c.country DESC) = 1
