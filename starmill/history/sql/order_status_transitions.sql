-- uses: models/current_models
-- uses: history/status_spells
SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(DISTINCT order_id) AS order_count, avg(spent) AS mean_hours, median(spent) AS median_hours
FROM (SELECT *, (epoch_us(ended) - epoch_us(since)) / 3.6e9 AS spent FROM spells)
WHERE ended IS NOT NULL
GROUP BY ALL
