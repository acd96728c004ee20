-- The records of admission files whose header passes.
-- uses: scan_csv, check_headers
SELECT scan_csv.*
FROM scan_csv JOIN check_headers USING (run_date, file_path, entity)
WHERE status = 'OK'
