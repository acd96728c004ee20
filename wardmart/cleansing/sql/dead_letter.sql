-- uses: screened_admissions
SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date,
       discharge_date, readmission_flag, run_date, reject_reason, missing_fields
FROM screened_admissions
WHERE reject_reason IS NOT NULL
