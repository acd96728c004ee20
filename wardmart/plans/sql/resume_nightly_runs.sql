-- records: loaded_records
-- uses: dead_letter
SELECT run_date, * EXCLUDE (run_date, missing_fields) FROM dead_letter
