-- uses: models/current_models
-- uses: analytics/basket_pairs
SELECT pairs.*, pair_orders / a.n AS confidence_a, pair_orders / b.n AS confidence_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs
JOIN product_orders a ON a.product_id = product_a
JOIN product_orders b ON b.product_id = product_b
WHERE pair_orders >= 3
