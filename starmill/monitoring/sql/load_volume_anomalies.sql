-- uses: history/raw_cells
WITH loaded AS (
    SELECT dataset, loaded_at::DATE AS load_day, count(*) AS n FROM raw_rows GROUP BY ALL
),
days AS (
    SELECT dataset, load_day, coalesce(n, 0) AS row_count
    FROM (SELECT dataset,
            unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
        FROM loaded GROUP BY dataset)
    LEFT JOIN loaded USING (dataset, load_day)
)
SELECT *,
    CASE WHEN count(*) OVER past = 28 THEN median(row_count::DOUBLE) OVER past END AS usual_rows,
    CASE WHEN count(*) OVER past = 28 THEN mad(row_count::DOUBLE) OVER past END AS usual_deviation,
    abs(row_count - usual_rows) > 5 * greatest(usual_deviation, 1) AS is_anomaly
FROM days
WINDOW past AS (PARTITION BY dataset ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
