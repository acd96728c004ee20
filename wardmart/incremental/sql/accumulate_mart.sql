-- more records: valid_drop_records
-- uses: flagged_stays, dim_patients, dim_doctors, dim_departments, dim_treatments
SELECT f.* EXCLUDE (run_date), age, gender, city, age_band, name AS doctor_name, specialization,
       department_name, treatment_name, treatment_cost, cost_band, run_date
FROM flagged_stays f
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN dim_doctors USING (doctor_id)
LEFT JOIN dim_departments USING (department_id)
LEFT JOIN dim_treatments USING (treatment_id)
