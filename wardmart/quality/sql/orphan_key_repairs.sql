-- uses: check_relationships
WITH known(column_name, id) AS (
    SELECT 'patient_id', patient_id FROM dim_patients
    UNION ALL SELECT 'doctor_id', doctor_id FROM dim_doctors
    UNION ALL SELECT 'department_id', department_id FROM dim_departments
    UNION ALL SELECT 'treatment_id', treatment_id FROM dim_treatments
)
SELECT column_name, missing_id, count(*) AS admissions, (
    SELECT if(count(*) = 1, min(id), NULL) FROM known
    WHERE known.column_name = orphans.column_name AND lower(id) = lower(missing_id)
) AS suggested_id
FROM check_relationships orphans
GROUP BY column_name, missing_id
