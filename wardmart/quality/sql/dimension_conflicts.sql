-- uses: clean_patients, clean_doctors, clean_departments, clean_treatments
WITH sent(entity, key_value, run_date) AS (
    SELECT 'patients', patient_id, run_date FROM (SELECT DISTINCT * FROM clean_patients)
    UNION ALL SELECT 'doctors', doctor_id, run_date FROM (SELECT DISTINCT * FROM clean_doctors)
    UNION ALL
    SELECT 'departments', department_id, run_date FROM (SELECT DISTINCT * FROM clean_departments)
    UNION ALL
    SELECT 'treatments', treatment_id, run_date FROM (SELECT DISTINCT * FROM clean_treatments)
)
SELECT entity, key_value, run_date, count(*) AS versions,
       run_date = max(run_date) OVER (PARTITION BY entity, key_value) AS is_newest
FROM sent
GROUP BY entity, key_value, run_date
QUALIFY versions > 1
