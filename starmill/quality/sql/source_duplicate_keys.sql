-- uses: sources/landed_records
SELECT drop_no, dataset, coalesce(as_integer::TEXT, value) AS key_text, count(*) AS occurrences,
    count(DISTINCT [fields[n] FOR n IN range(1, len(header) + 1) IF n != column_no]) AS variants
FROM fields
WHERE column_no = list_position(header, key_column)
GROUP BY ALL
HAVING count(*) > 1
