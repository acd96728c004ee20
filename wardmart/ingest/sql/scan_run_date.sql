-- uses: valid_drop_records
SELECT entity, * EXCLUDE (run_date, file_path, entity, corrupt), run_date
FROM valid_drop_records
WHERE run_date = (SELECT max(run_date) FROM validate_drops WHERE passed)
