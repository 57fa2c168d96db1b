-- uses: models/current_models
SELECT * FROM fact_sales
