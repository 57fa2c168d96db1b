-- uses: models/current_models
SELECT * FROM int_orders_deduped
