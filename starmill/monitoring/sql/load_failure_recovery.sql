WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY target_table ORDER BY ingestion_timestamp, pipeline_run_id, file_name) AS n
    FROM ingestion_file_log WHERE status IN ('SUCCESS', 'FAILED')
),
streaks AS (
    SELECT target_table, min(n) AS first_n, max(n) AS last_n, count(*) AS attempts,
        count(DISTINCT file_hash) AS file_count
    FROM (SELECT *, n - row_number() OVER (PARTITION BY target_table ORDER BY n) AS streak
        FROM attempts WHERE status = 'FAILED')
    GROUP BY target_table, streak
)
SELECT s.target_table,
    row_number() OVER (PARTITION BY s.target_table ORDER BY first_n)::INT AS incident_no,
    f.ingestion_timestamp AS first_failed_at, f.error_message AS first_error, attempts, file_count,
    r.ingestion_timestamp AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS outage_seconds,
    r.file_hash = l.file_hash AS same_file
FROM streaks s
JOIN attempts f ON f.target_table = s.target_table AND f.n = first_n
JOIN attempts l ON l.target_table = s.target_table AND l.n = last_n
LEFT JOIN attempts r ON r.target_table = s.target_table AND r.n = last_n + 1
