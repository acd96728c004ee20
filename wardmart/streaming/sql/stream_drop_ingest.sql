-- records: accepted_file_records
-- uses: typed_admissions
SELECT run_date, file_path, * EXCLUDE (run_date, file_path) FROM typed_admissions
