-- The newest version of each admission, flagged among those versions alone.
-- uses: merge_admissions
SELECT * EXCLUDE (run_date, first_run_date),
       coalesce(admission_date - lag(admission_date) OVER earlier <= 30, false) AS readmission_flag,
       run_date
FROM merge_admissions
WINDOW earlier AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
