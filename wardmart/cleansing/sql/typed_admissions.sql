-- The valid rows, typed, with whatever other columns came with them.
-- uses: screened_admissions
SELECT regexp_replace(COLUMNS('_id$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
       admitted AS admission_date, discharged AS discharge_date,
       greatest(discharged - admitted, 0) AS length_of_stay,
       coalesce(lower(readmission_flag) = 'true', false) AS readmission_flag,
       COLUMNS('^(run_date|file_path)$')
FROM screened_admissions
WHERE reject_reason IS NULL
