-- uses: models/current_models
-- uses: history/status_spells
SELECT order_id, since AS pending_since, ended AS resolved_at, next_status
FROM spells
WHERE status = 'pending'
    AND coalesce(ended, (SELECT max(_ingestion_timestamp) FROM raw_orders))
        > since + INTERVAL 168 HOURS
