-- uses: models/current_models
WITH earned AS (
    SELECT product_id, coalesce(sum(sales_amount), 0) AS revenue
    FROM dim_products LEFT JOIN completed USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS sales_rank,
        sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS overall
    FROM earned WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, sales_rank, so_far::DOUBLE / overall AS cumulative_share,
    CASE WHEN sales_rank IS NULL THEN 'none' WHEN (so_far - revenue) * 5 < overall * 4 THEN 'A'
        WHEN (so_far - revenue) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
