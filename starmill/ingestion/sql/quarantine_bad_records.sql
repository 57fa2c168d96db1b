-- uses: sources/landed_records
SELECT drop_no, file_name, line_no, column_name, kind AS expected_type, value AS bad_value,
    line_text
FROM cells
WHERE is_bad
