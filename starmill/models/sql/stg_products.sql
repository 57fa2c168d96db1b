-- uses: models/current_models
SELECT * FROM stg_products
