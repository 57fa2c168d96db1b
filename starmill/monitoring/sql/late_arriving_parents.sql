-- uses: history/raw_cells
WITH links AS (
    SELECT relation_name, parent, business_key, stored_values[column_no]::BIGINT AS parent_id,
        min(loaded_at) AS linked_at
    FROM raw_rows JOIN (VALUES
        ('item_order', 'order_items', 2, 'orders'), ('item_product', 'order_items', 3, 'products'),
        ('order_customer', 'orders', 2, 'customers'))
            AS t(relation_name, dataset, column_no, parent)
        USING (dataset)
    WHERE business_key IS NOT NULL AND parent_id IS NOT NULL
    GROUP BY ALL
),
waits AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(linked_at)) / 3.6e9 AS waited
    FROM links LEFT JOIN (
        SELECT dataset AS parent, business_key AS parent_id, min(loaded_at) AS arrived_at
        FROM raw_rows GROUP BY ALL) USING (parent, parent_id)
)
SELECT relation_name, date_trunc('month', linked_at)::DATE AS month_start, count(*) AS links,
    count(*) FILTER (waited > 0) AS late_links, count(*) - count(arrived_at) AS missing_links,
    avg(waited) FILTER (waited > 0) AS mean_wait_hours,
    max(waited) FILTER (waited > 0) AS max_wait_hours
FROM waits
GROUP BY ALL
