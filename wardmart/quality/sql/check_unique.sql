-- uses: clean_admissions, clean_patients, clean_doctors, clean_departments, clean_treatments
SELECT entity, key_value, count(*) AS occurrences
FROM (
    SELECT 'admissions' AS entity, admission_id AS key_value FROM clean_admissions
    UNION ALL SELECT 'patients', patient_id FROM clean_patients
    UNION ALL SELECT 'doctors', doctor_id FROM clean_doctors
    UNION ALL SELECT 'departments', department_id FROM clean_departments
    UNION ALL SELECT 'treatments', treatment_id FROM clean_treatments
)
GROUP BY ALL
HAVING count(*) > 1
