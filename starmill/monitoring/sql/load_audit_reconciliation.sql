-- uses: history/raw_cells
WITH logged AS (
    SELECT pipeline_run_id AS run_id, target_table,
        sum(rows_loaded) FILTER (status = 'SUCCESS')::BIGINT AS logged_rows,
        count(*) FILTER (status = 'FAILED') AS failures
    FROM ingestion_file_log GROUP BY ALL
),
found AS (
    SELECT run_id, upper('raw_' || dataset) AS target_table, count(*) AS n FROM raw_rows
    GROUP BY ALL
)
SELECT run_id, target_table, logged_rows, coalesce(failures, 0) AS failed_attempts,
    coalesce(n, 0) AS stored_rows,
    CASE WHEN n > 0 AND logged_rows IS NULL THEN 'unlogged'
        WHEN logged_rows != stored_rows THEN 'mismatch' ELSE 'ok' END AS verdict
FROM logged FULL JOIN found USING (run_id, target_table)
