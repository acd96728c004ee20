-- uses: typed_admissions
SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date,
       discharge_date, length_of_stay, readmission_flag, run_date
FROM typed_admissions
