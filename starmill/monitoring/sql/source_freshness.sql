-- uses: history/raw_cells
SELECT dataset, count(loaded_at) AS row_count, count(DISTINCT business_key) AS key_count,
    count(DISTINCT loaded_at) AS load_count, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS watermark,
    (epoch_us(max(max(loaded_at)) OVER ()) - epoch_us(watermark)) // 1000000 AS lag_seconds,
    max(nullif(gap, 0)) // 1000000 AS longest_gap_seconds
FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items')) AS t(dataset)
LEFT JOIN (
    SELECT *, epoch_us(loaded_at)
        - epoch_us(lag(loaded_at) OVER (PARTITION BY dataset ORDER BY loaded_at)) AS gap
    FROM raw_rows) USING (dataset)
GROUP BY dataset
