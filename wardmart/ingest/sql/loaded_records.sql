-- The records of the main files of all drops that are loaded.
-- uses: scan_csv, drop_statuses
SELECT scan_csv.*
FROM scan_csv JOIN drop_statuses USING (run_date)
WHERE status = 'loaded' AND file_path = entity || '.csv'
