-- uses: models/current_models
WITH RECURSIVE holders AS (
    FROM (SELECT DISTINCT customer_id, email FROM stg_customers)
    WHERE customer_id IS NOT NULL AND email != ''
    QUALIFY count(*) OVER (PARTITION BY email) <= 10
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM holders a JOIN holders b USING (email)
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM stg_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
