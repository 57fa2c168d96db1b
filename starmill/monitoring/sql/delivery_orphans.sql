-- uses: history/raw_cells
-- uses: sources/landed_records
WITH mentions AS (
    SELECT drop_no, relation_name, parent, as_integer AS parent_id, count(*) AS records
    FROM cells JOIN (VALUES
        ('item_order', 'order_items', 2, 'orders'), ('item_product', 'order_items', 3, 'products'),
        ('order_customer', 'orders', 2, 'customers'))
            AS t(relation_name, dataset, column_no, parent)
        USING (dataset, column_no)
    WHERE as_integer IS NOT NULL
    GROUP BY ALL
),
delivered AS (
    SELECT dataset AS parent, as_integer AS parent_id, min(drop_no) AS arrives_in_drop
    FROM cells WHERE column_no = 1 GROUP BY ALL
)
SELECT drop_no, relation_name, parent_id, records, arrives_in_drop
FROM mentions
ANTI JOIN raw_rows ON dataset = parent AND business_key = parent_id
LEFT JOIN delivered USING (parent, parent_id)
WHERE arrives_in_drop IS NULL OR arrives_in_drop > drop_no
