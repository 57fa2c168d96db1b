-- uses: sources/landed_records
SELECT drop_no, dataset, record_count, generate_subscripts(fields, 1)::INT AS field_no,
    unnest(fields) AS value
FROM (
    SELECT drop_no, dataset, count(*) AS record_count, first(fields ORDER BY line_no) AS fields
    FROM records GROUP BY ALL)
