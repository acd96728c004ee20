-- The records that the last full refresh reads.
-- uses: loaded_records
SELECT * FROM loaded_records
WHERE run_date = (SELECT max(run_date) FROM drop_statuses WHERE status = 'loaded')
