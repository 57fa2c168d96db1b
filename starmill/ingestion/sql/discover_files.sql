-- uses: sources/landed_records
SELECT drop_no, file_path AS file_name, target_table, key_column,
    row_number() OVER (PARTITION BY drop_no ORDER BY dataset_no)::INT AS load_order, size_bytes
FROM dataset_files
