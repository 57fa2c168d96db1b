-- uses: models/current_models
-- uses: models/past_models
-- uses: models/merged_fact
SELECT phase, count(order_id) AS row_count, count(DISTINCT order_item_id) AS item_count,
    coalesce(sum(sales_amount) FILTER (status = 'completed'), 0) AS completed_total,
    max(_ingestion_timestamp) AS watermark
FROM (VALUES ('initial', 'july'), ('stopped', 'july'), ('restarted', 'july and now'),
    ('repeated', 'july and now'), ('full_refresh', 'now')) AS t(phase, schedule)
LEFT JOIN merged USING (schedule)
GROUP BY phase
