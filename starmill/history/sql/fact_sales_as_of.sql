-- uses: models/current_models
-- uses: models/past_models
SELECT l.* EXCLUDE (moment, _ingestion_timestamp), country, category, price AS list_price
FROM lines_at l
LEFT JOIN customers_at USING (moment, customer_id)
LEFT JOIN products_at USING (moment, product_id)
WHERE moment = '2025-07-01'
