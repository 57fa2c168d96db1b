-- uses: sources/landed_records
SELECT drop_no, dataset, fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3,
    fields[4] AS field_4,
    CASE WHEN dataset IN ('customers', 'order_items') THEN fields[5] END AS field_5,
    CASE WHEN dataset = 'customers' THEN fields[6] END AS field_6
FROM records
