-- uses: models/current_models
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id)
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(sales_amount), 0) AS revenue
FROM completed JOIN cohorts USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
