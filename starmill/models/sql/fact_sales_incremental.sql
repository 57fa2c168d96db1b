-- uses: models/current_models
-- uses: models/past_models
-- uses: models/merged_fact
SELECT * EXCLUDE (schedule) FROM merged WHERE schedule = 'quarterly'
