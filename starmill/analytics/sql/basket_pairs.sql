-- Each completed order's distinct products, and how many orders hold each product and each pair.
baskets AS (SELECT DISTINCT order_id, product_id FROM completed WHERE product_id IS NOT NULL),
product_orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
