-- uses: models/current_models
SELECT * FROM int_order_items_deduped
