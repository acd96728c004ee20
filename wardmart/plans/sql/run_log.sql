-- uses: load_audit
WITH models AS (
    SELECT run_date, count(DISTINCT (entity, regexp_replace(
        coalesce(patient_id, doctor_id, department_id, treatment_id),
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ))) AS dimension_rows
    FROM loaded_records WHERE entity <> 'admissions' GROUP BY run_date
), loads AS (
    SELECT run_date, bool_and(status = 'loaded') AS loaded, sum(rows_read) AS rows_read,
           sum(rows_loaded) AS typed, sum(rows_loaded) FILTER (entity = 'admissions') AS facts
    FROM load_audit GROUP BY run_date
), nights AS (
    SELECT *, run_date = max(run_date) OVER () AS newest
    FROM validate_drops JOIN loads USING (run_date) LEFT JOIN models USING (run_date)
), runs (run_date, command, attempt, succeeded, items_in, items_out) AS (
    SELECT run_date, 'land', 1, false, 0, 0 FROM nights WHERE newest
    UNION ALL SELECT run_date, 'land', if(newest, 2, 1), true, file_count, file_count FROM nights
    UNION ALL SELECT run_date, 'validate', 1, passed, file_count, file_count - failed_files
    FROM nights
    UNION ALL SELECT run_date, 'load', 1, loaded, rows_read, typed FROM nights WHERE passed
    UNION ALL SELECT run_date, 'publish', 1, true, typed, facts + coalesce(dimension_rows, 0)
    FROM nights WHERE loaded
)
SELECT run_date, command, attempt::BIGINT AS attempt, if(succeeded, 'succeeded', 'failed') AS status,
       items_in::BIGINT AS items_in, items_out::BIGINT AS items_out
FROM runs
