-- uses: sources/landed_records
-- uses: quality/delivery_rules
SELECT drop_no, dataset, column_name, rule_name, value AS invalid_value, count(*) AS occurrences
FROM examined
WHERE offends
GROUP BY ALL
