-- Each distinct text in the master records, stripped and in title case.
WITH texts AS (
    SELECT unnest([patient_id, age, gender, city]) AS text FROM raw_patients
    UNION SELECT unnest([doctor_id, name, specialization]) FROM raw_doctors
    UNION SELECT unnest([department_id, department_name]) FROM raw_departments
    UNION SELECT unnest([treatment_id, treatment_name, treatment_cost]) FROM raw_treatments
)
SELECT text,
       regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped,
       if(stripped[1] = 'ß', 'Ss', upper(stripped[1])) || lower(stripped[2:]) AS capitalized,
       coalesce(array_to_string([
           if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])
           FOR run IN regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
       ], ''), '') AS titled
FROM texts
WHERE text IS NOT NULL
