-- uses: sources/landed_records
SELECT drop_no, file_path AS file_name, target_table, file_hash,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILED') AS failures,
    CASE WHEN successes > 0 THEN 'skip' WHEN failures > 0 THEN 'retry' ELSE 'load' END AS decision
FROM dataset_files LEFT JOIN ingestion_file_log USING (file_hash, target_table)
GROUP BY drop_no, file_path, target_table, file_hash
