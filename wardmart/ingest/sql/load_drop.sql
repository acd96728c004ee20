-- records: newest_loaded_records
-- uses: clean_admissions, clean_patients, clean_doctors, clean_departments, clean_treatments
SELECT * EXCLUDE (run_date)
FROM (
    SELECT 'admissions' AS entity, * FROM clean_admissions
    UNION ALL BY NAME SELECT 'patients' AS entity, * FROM clean_patients
    UNION ALL BY NAME SELECT 'doctors' AS entity, * FROM clean_doctors
    UNION ALL BY NAME SELECT 'departments' AS entity, * FROM clean_departments
    UNION ALL BY NAME SELECT 'treatments' AS entity, * FROM clean_treatments
)
