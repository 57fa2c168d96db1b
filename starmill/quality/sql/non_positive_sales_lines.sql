-- uses: models/current_models
SELECT order_item_id, quantity, unit_price FROM fact_sales WHERE quantity <= 0 OR unit_price < 0
