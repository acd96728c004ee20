-- uses: stay_order
SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date,
       discharge_date, length_of_stay, coalesce(gap_days <= 30, false) AS readmission_flag
FROM stay_order
