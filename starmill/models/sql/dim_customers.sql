-- uses: models/current_models
SELECT * FROM dim_customers
