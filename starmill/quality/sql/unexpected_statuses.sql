-- uses: models/current_models
SELECT status, count(*) AS occurrences
FROM int_orders_deduped
WHERE status NOT IN ('completed', 'pending', 'cancelled')
GROUP BY status
