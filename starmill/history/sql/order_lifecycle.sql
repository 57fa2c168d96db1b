-- uses: models/current_models
-- uses: history/status_spells
SELECT order_id, o.status, min(since) AS first_loaded_at,
    min(since) FILTER (s.status IN ('completed', 'cancelled')) AS first_closed_at,
    max(since) AS status_since, count(*) - 1 AS status_changes,
    count(*) FILTER (s.status IN ('completed', 'cancelled') AND next_status = 'pending')
        AS reopenings,
    coalesce(sum(epoch_us(ended) - epoch_us(since)) FILTER (s.status = 'pending'), 0) / 3.6e9
        AS hours_pending
FROM spells s JOIN int_orders_deduped o USING (order_id)
GROUP BY ALL
