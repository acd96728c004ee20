-- uses: clean_admissions
WITH placed AS (
    SELECT * EXCLUDE (readmission_flag),
           run_date >= (SELECT date_trunc('month', max(run_date)) FROM raw_admissions) AS added,
           row_number() OVER (
               ORDER BY admission_date, admission_id, discharge_date, doctor_id, department_id,
                        treatment_id, run_date
           ) AS place
    FROM clean_admissions
), gaps AS (
    SELECT *,
           admission_date - lag(admission_date) OVER (PARTITION BY patient_id ORDER BY place) AS gap,
           admission_date - lag(admission_date) OVER (PARTITION BY patient_id, added ORDER BY place)
               AS stored_gap
    FROM placed
)
SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date,
       discharge_date, length_of_stay, coalesce(gap <= 30, false) AS readmission_flag, run_date,
       CASE WHEN added THEN 'added'
            WHEN readmission_flag <> coalesce(stored_gap <= 30, false) THEN 'reflagged'
            ELSE 'kept' END AS change_kind
FROM gaps
