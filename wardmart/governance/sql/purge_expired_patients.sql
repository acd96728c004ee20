-- uses: dead_letter, clean_admissions, dim_patients
WITH named AS (
    SELECT table_name, run_date, nullif(
        regexp_replace(patient_id, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''
    ) AS patient
    FROM (
        SELECT 'raw_admissions' AS table_name, patient_id, run_date FROM raw_admissions
        UNION ALL SELECT 'raw_patients', patient_id, run_date FROM raw_patients
        UNION ALL SELECT 'dead_letter', patient_id, NULL FROM dead_letter
        UNION ALL SELECT 'fact_admissions', patient_id, NULL FROM clean_admissions
        UNION ALL SELECT 'dim_patients', patient_id, NULL FROM dim_patients
    )
), judged AS (
    SELECT *, patient IS NOT NULL
              AND max(run_date) OVER () - max(run_date) OVER (PARTITION BY patient) > 730 AS expired
    FROM named
)
SELECT table_name, count(expired) AS rows_before,
       count(*) FILTER (expired) AS rows_erased,
       count(DISTINCT patient) FILTER (expired) AS patients_erased,
       count(*) FILTER (NOT expired) AS rows_kept,
       count(DISTINCT patient) FILTER (NOT expired) AS patients_kept
FROM unnest(['raw_admissions', 'raw_patients', 'dead_letter', 'fact_admissions', 'dim_patients'])
    AS tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
