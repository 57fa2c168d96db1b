-- The incremental fact after each of several schedules of builds.
schedules AS (
    SELECT schedule, unnest(builds)::TIMESTAMP AS moment
    FROM (VALUES
        ('quarterly', ['2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01', 'infinity']),
        ('july', ['2025-07-01']),
        ('july and now', ['2025-07-01', 'infinity']),
        ('october and now', ['2025-10-01', 'infinity']),
        ('now', ['infinity'])) AS t(schedule, builds)
),
watermarks AS (
    SELECT schedule, moment, max(max(_ingestion_timestamp)) OVER (
        PARTITION BY schedule ORDER BY moment
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM schedules JOIN lines_at USING (moment)
    GROUP BY schedule, moment
),
merged AS (
    SELECT * EXCLUDE (moment, watermark)
    FROM watermarks JOIN lines_at USING (moment)
    WHERE watermark IS NULL OR _ingestion_timestamp > watermark
    QUALIFY order_item_id IS NULL
        OR row_number() OVER (PARTITION BY schedule, order_item_id ORDER BY moment DESC) = 1
)
