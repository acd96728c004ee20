-- uses: fact_admissions, dim_patients, dim_doctors, dim_departments, dim_treatments
SELECT 'patient_id' AS column_name, patient_id AS missing_id, admission_id, admission_date
FROM fact_admissions ANTI JOIN dim_patients USING (patient_id)
UNION ALL
SELECT 'doctor_id', doctor_id, admission_id, admission_date
FROM fact_admissions ANTI JOIN dim_doctors USING (doctor_id)
UNION ALL
SELECT 'department_id', department_id, admission_id, admission_date
FROM fact_admissions ANTI JOIN dim_departments USING (department_id)
UNION ALL
SELECT 'treatment_id', treatment_id, admission_id, admission_date
FROM fact_admissions ANTI JOIN dim_treatments USING (treatment_id)
