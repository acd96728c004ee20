-- uses: clean_admissions, clean_patients, clean_doctors, clean_departments, clean_treatments
WITH named AS (
    SELECT run_date, unnest(['patient_id', 'doctor_id', 'department_id', 'treatment_id']) AS column_name,
           unnest([patient_id, doctor_id, department_id, treatment_id]) AS id
    FROM clean_admissions
), known(column_name, id, known_from) AS (
    SELECT 'patient_id', patient_id, min(run_date) FROM clean_patients GROUP BY 2
    UNION ALL SELECT 'doctor_id', doctor_id, min(run_date) FROM clean_doctors GROUP BY 2
    UNION ALL SELECT 'department_id', department_id, min(run_date) FROM clean_departments GROUP BY 2
    UNION ALL SELECT 'treatment_id', treatment_id, min(run_date) FROM clean_treatments GROUP BY 2
)
SELECT column_name, date_trunc('month', run_date)::DATE AS run_month, count(*) AS admissions,
       count(*) FILTER (known_from <= run_date) AS on_time,
       count(*) FILTER (known_from > run_date) AS late,
       count(*) FILTER (known_from IS NULL) AS unmatched,
       max(known_from - run_date) FILTER (known_from > run_date) AS max_wait_days
FROM named LEFT JOIN known USING (column_name, id)
GROUP BY ALL
