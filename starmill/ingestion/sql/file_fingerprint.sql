-- uses: sources/landed_records
SELECT drop_no, file_path, file_hash, size_bytes,
    min(drop_no) OVER (PARTITION BY file_hash) AS first_drop,
    count(*) OVER (PARTITION BY file_hash) AS copies
FROM files
