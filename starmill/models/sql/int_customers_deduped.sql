-- uses: models/current_models
SELECT * FROM int_customers_deduped
