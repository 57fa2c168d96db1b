-- uses: models/current_models
-- uses: quality/check_failures
SELECT *, failures = 0 AS passed FROM check_failures
