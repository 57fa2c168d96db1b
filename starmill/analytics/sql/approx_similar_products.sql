-- uses: models/current_models
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT product_id, customer_id FROM completed WHERE customer_id IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))
