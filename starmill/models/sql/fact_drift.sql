-- uses: models/current_models
-- uses: models/past_models
-- uses: models/merged_fact
WITH kept AS (
    SELECT * EXCLUDE (schedule, _ingestion_timestamp) FROM merged WHERE schedule = 'quarterly'
)
SELECT 'incremental' AS found_in, * FROM (FROM kept EXCEPT ALL FROM fact_sales)
UNION ALL
SELECT 'full', * FROM (FROM fact_sales EXCEPT ALL FROM kept)
