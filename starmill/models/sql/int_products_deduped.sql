-- uses: models/current_models
SELECT * FROM int_products_deduped
