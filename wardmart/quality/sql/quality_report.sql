-- uses: check_relationships, check_accepted_values, check_accepted_range
WITH own_ids(model, column_name) AS (
    VALUES ('fact_admissions', 'admission_id'), ('dim_patients', 'patient_id'),
           ('dim_doctors', 'doctor_id'), ('dim_departments', 'department_id'),
           ('dim_treatments', 'treatment_id')
), declared AS (
    SELECT model, column_name, unnest(['unique', 'not_null']) AS check_name FROM own_ids
    UNION ALL
    SELECT 'fact_admissions', column_name, unnest(['not_null', 'relationships'])
    FROM own_ids WHERE model <> 'fact_admissions'
    UNION ALL SELECT 'fact_admissions', 'length_of_stay', unnest(['not_null', 'accepted_range'])
    UNION ALL SELECT 'dim_patients', 'gender', 'accepted_values'
    UNION ALL SELECT 'dim_treatments', 'treatment_cost', 'accepted_range'
), cells(model, column_name, cell) AS (
    SELECT 'fact_admissions',
           unnest(['admission_id', 'patient_id', 'doctor_id', 'department_id', 'treatment_id',
                   'length_of_stay']),
           unnest([admission_id, patient_id, doctor_id, department_id, treatment_id,
                   length_of_stay::VARCHAR])
    FROM fact_admissions
    UNION ALL SELECT 'dim_patients', 'patient_id', patient_id FROM dim_patients
    UNION ALL SELECT 'dim_doctors', 'doctor_id', doctor_id FROM dim_doctors
    UNION ALL SELECT 'dim_departments', 'department_id', department_id FROM dim_departments
    UNION ALL SELECT 'dim_treatments', 'treatment_id', treatment_id FROM dim_treatments
), violations(model, column_name, check_name) AS (
    SELECT model, column_name, 'unique' FROM cells WHERE cell IS NOT NULL
    GROUP BY model, column_name, cell HAVING count(*) > 1
    UNION ALL SELECT model, column_name, 'not_null' FROM cells WHERE cell IS NULL
    UNION ALL SELECT 'fact_admissions', column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT 'dim_patients', 'gender', 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT model, column_name, 'accepted_range' FROM check_accepted_range
)
SELECT model, column_name, check_name, count(v.model) AS failures, count(v.model) = 0 AS passed
FROM declared LEFT JOIN violations v USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
