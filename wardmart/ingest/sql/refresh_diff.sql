-- records: loaded_records
-- uses: clean_admissions
WITH contents AS (
    SELECT run_date AS night, admission_id, list_sort(list(DISTINCT
        (patient_id, doctor_id, department_id, treatment_id, admission_date, discharge_date)
    )) AS content
    FROM clean_admissions
    GROUP BY ALL
), comparisons AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
    FROM drop_statuses
    WHERE status = 'loaded'
    QUALIFY previous_run_date IS NOT NULL
)
SELECT run_date, previous_run_date, admission_id,
       CASE WHEN older.content IS NULL THEN 'added'
            WHEN newer.content IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (FROM comparisons JOIN contents ON night = run_date) newer
FULL JOIN (FROM comparisons JOIN contents ON night = previous_run_date) older
    USING (run_date, previous_run_date, admission_id)
WHERE newer.content IS DISTINCT FROM older.content
