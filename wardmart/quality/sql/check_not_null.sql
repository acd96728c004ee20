SELECT entity, column_name, record_id, run_date
FROM (
    SELECT 'admissions' AS entity, admission_id AS record_id, run_date,
           unnest(['admission_id', 'patient_id', 'doctor_id', 'department_id', 'treatment_id']) AS column_name,
           unnest([admission_id, patient_id, doctor_id, department_id, treatment_id]) AS tested
    FROM raw_admissions
    UNION ALL SELECT 'patients', patient_id, run_date, 'patient_id', patient_id FROM raw_patients
    UNION ALL SELECT 'doctors', doctor_id, run_date, 'doctor_id', doctor_id FROM raw_doctors
    UNION ALL
    SELECT 'departments', department_id, run_date, 'department_id', department_id FROM raw_departments
    UNION ALL
    SELECT 'treatments', treatment_id, run_date, 'treatment_id', treatment_id FROM raw_treatments
)
WHERE tested IS NULL
