-- uses: clean_admissions
SELECT * EXCLUDE (readmission_flag), min(run_date) OVER (PARTITION BY admission_id) AS first_run_date
FROM clean_admissions
WHERE admission_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY admission_id
    ORDER BY run_date DESC, patient_id, doctor_id, department_id, treatment_id, admission_date,
             discharge_date
) = 1
