-- uses: models/current_models
-- uses: history/status_spells
WITH days AS (
    SELECT since::DATE AS load_day, status FROM spells
    UNION SELECT ended::DATE, status FROM spells WHERE ended IS NOT NULL
)
SELECT load_day, d.status, count(*) FILTER (since::DATE = load_day) AS orders_in,
    count(*) FILTER (ended::DATE = load_day) AS orders_out,
    count(*) FILTER (ended IS NULL OR ended::DATE > load_day) AS orders_at_close
FROM days d JOIN spells s ON s.status IS NOT DISTINCT FROM d.status AND since::DATE <= load_day
GROUP BY ALL
