-- uses: models/current_models
WITH closing_orders AS (
    SELECT o.*, month_start
    FROM (SELECT DISTINCT order_id, date_trunc('month', order_date)::DATE AS month_start
        FROM stg_orders) m
    JOIN stg_orders o
        ON o.order_id = m.order_id AND _ingestion_timestamp < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, o.order_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, customer_id DESC, order_date DESC,
        status DESC) = 1
),
closing_items AS (
    FROM (SELECT DISTINCT month_start FROM closing_orders)
    JOIN raw_order_items ON _ingestion_timestamp < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, order_item_id ORDER BY
        _ingestion_timestamp DESC, _pipeline_run_id DESC, order_id DESC, product_id DESC,
        quantity DESC, unit_price DESC) = 1
),
lines AS (
    SELECT month_start, true AS reported, quantity * unit_price AS amount
    FROM closing_orders JOIN closing_items USING (month_start, order_id)
    WHERE status = 'completed' AND date_trunc('month', order_date) = month_start
    UNION ALL
    SELECT date_trunc('month', order_date)::DATE, false, sales_amount
    FROM completed WHERE order_date IS NOT NULL
)
SELECT month_start, count(*) FILTER (reported) AS reported_lines,
    coalesce(sum(amount) FILTER (reported), 0) AS reported_revenue,
    count(*) FILTER (NOT reported) AS current_lines,
    coalesce(sum(amount) FILTER (NOT reported), 0) AS current_revenue,
    current_revenue - reported_revenue AS restatement
FROM lines
GROUP BY month_start
