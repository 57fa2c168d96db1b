-- uses: models/current_models
-- uses: quality/check_failures
SELECT model, column_name, row_key FROM required_cells WHERE is_null
