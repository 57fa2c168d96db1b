-- uses: models/current_models
WITH buyers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(sales_amount), 0) AS monetary
    FROM completed WHERE customer_id IS NOT NULL AND order_date < '2026-01-01' GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
