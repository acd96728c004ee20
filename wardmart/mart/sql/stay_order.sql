-- Cleaned admissions with their place in the patient's stay order and the row before them.
-- uses: clean_admissions
SELECT *, row_number() OVER earlier AS stay_number,
       lag(admission_date) OVER earlier AS prev_admission_date,
       lag(doctor_id) OVER earlier AS prev_doctor_id,
       lag(department_id) OVER earlier AS prev_department_id,
       admission_date - lag(admission_date) OVER earlier AS gap_days
FROM clean_admissions
WINDOW earlier AS (
    PARTITION BY patient_id
    ORDER BY admission_date, admission_id, discharge_date, doctor_id, department_id, treatment_id,
             readmission_flag
)
