-- records: loaded_records
-- uses: dead_letter
SELECT run_date, entity, status, file_count, rows_read, rows_read - rows_rejected AS rows_loaded,
       rows_rejected
FROM (
    SELECT d.run_date, e.entity, status,
           (SELECT count(*) FROM landable_files f WHERE f.run_date = d.run_date AND f.entity = e.entity)
               AS file_count,
           (SELECT count(*) FROM loaded_records r WHERE r.run_date = d.run_date AND r.entity = e.entity)
               AS rows_read,
           (SELECT count(*) FROM dead_letter x WHERE x.run_date = d.run_date AND e.entity = 'admissions')
               AS rows_rejected
    FROM drop_statuses d, entity_fields e
)
